WITH <<page_logs>>, <<range>>
SELECT r.dt, count(DISTINCT v.mid) AS uv FROM report_days r LEFT JOIN page_views v ON v.dt = r.dt GROUP BY r.dt
