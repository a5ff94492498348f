WITH <<page_logs>>, <<range>>
SELECT r.dt, count(v.value) AS pv FROM report_days r LEFT JOIN page_views v ON v.dt = r.dt GROUP BY r.dt
