WITH <<page_logs>>, <<range>>
SELECT ch, count(*) AS pv FROM page_views WHERE dt IN (SELECT dt FROM report_days) GROUP BY ch
