WITH <<change_rows>>, <<orders>>, <<range>>,
paid_ids AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(elem, 'order_id') AS BIGINT) AS id
  FROM change_rows WHERE "table" = 'payment_info' AND "type" = 'INSERT'
),
per_day AS (
  SELECT CAST(create_time AS DATE) AS dt, count(*) AS orders,
         count(*) FILTER (WHERE id IN (SELECT id FROM paid_ids WHERE id IS NOT NULL)) AS paid
  FROM headers WHERE CAST(create_time AS DATE) IN (SELECT dt FROM report_days) GROUP BY 1
)
SELECT r.dt, coalesce(p.orders, 0) AS orders, coalesce(p.paid, 0) AS paid,
       CASE WHEN coalesce(p.orders, 0) > 0 THEN p.paid / p.orders END AS rate
FROM report_days r LEFT JOIN per_day p USING (dt)
