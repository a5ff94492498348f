WITH <<page_logs>>, <<range>>,
in_range AS (SELECT * FROM page_views WHERE dt IN (SELECT dt FROM report_days)),
first_days AS (SELECT mid, min(dt) AS first_dt FROM page_views GROUP BY mid)
SELECT (SELECT count(*) FROM in_range) AS pv,
       (SELECT count(DISTINCT mid) FROM in_range) AS uv,
       (SELECT count(*) FROM first_days WHERE first_dt IN (SELECT dt FROM report_days)) AS new_count
