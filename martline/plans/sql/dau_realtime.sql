WITH <<page_logs>>, <<dau>>,
hours AS (
  SELECT hr, count(*) FILTER (WHERE dt = DATE '<<day>>') AS dau_td,
         count(*) FILTER (WHERE dt = DATE '<<day>>' - INTERVAL 1 DAY) AS dau_yd
  FROM dau_rows WHERE dt IN (DATE '<<day>>', DATE '<<day>>' - INTERVAL 1 DAY) GROUP BY hr
)
SELECT hr, dau_td, dau_yd, (SELECT count(*) FROM dau_rows WHERE dt = DATE '<<day>>') AS dau_total FROM hours
