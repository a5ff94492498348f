WITH <<page_logs>>, <<dau>>
SELECT dt, hr, count(*) AS dau FROM dau_rows GROUP BY dt, hr
