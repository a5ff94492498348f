WITH <<page_logs>>, <<dau>>
SELECT hr, count(*) AS dau FROM dau_rows WHERE dt = DATE '<<day>>' GROUP BY hr
