WITH <<page_logs>>, <<dau>>
SELECT DATE '<<day>>' AS dt, count(*) AS dau FROM dau_rows WHERE dt = DATE '<<day>>'
