WITH <<page_logs>>, <<range>>, <<sessions>>
SELECT ch, count(*) AS sessions, count(*) FILTER (WHERE pages = 1) AS bounces,
       100.0 * count(*) FILTER (WHERE pages = 1) / count(*) AS bounce_rate
FROM sessions WHERE dt IN (SELECT dt FROM report_days) GROUP BY ch
