-- Sessions: each entry starts one; views before a device's first entry belong to none.
numbered AS (
  SELECT *, sum(CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY mid ORDER BY ts, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM page_views
),
session_views AS (
  SELECT *, row_number() OVER (PARTITION BY mid, session_no ORDER BY ts, value) AS k
  FROM numbered WHERE session_no > 0
),
sessions AS (
  SELECT mid, session_no,
         max(dt) FILTER (WHERE last_page_id IS NULL) AS dt,
         max(ch) FILTER (WHERE last_page_id IS NULL) AS ch,
         count(*) AS pages, sum(coalesce(during_time, 0)) AS during_ms
  FROM session_views GROUP BY mid, session_no
)
