WITH <<page_logs>>, <<range>>,
counts AS (
  SELECT dt, item AS keyword, count(*) AS searches FROM page_views
  WHERE dt IN (SELECT dt FROM report_days) AND item_type = 'keyword' AND item IS NOT NULL
  GROUP BY dt, item
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY searches DESC, keyword) AS INTEGER) AS rank FROM counts
)
SELECT dt, rank, keyword, searches FROM ranked WHERE rank <= 10
