-- The report range: the days from as_of - days to as_of - 1.
report_days AS (
  SELECT CAST(d AS DATE) AS dt
  FROM range(DATE '<<as_of>>' - INTERVAL (<<days>>) DAY, DATE '<<as_of>>', INTERVAL 1 DAY) t(d)
)
