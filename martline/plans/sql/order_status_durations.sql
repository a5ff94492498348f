WITH <<change_rows>>, <<orders>>, <<range>>,
status_log AS (
  SELECT TRY_CAST(json_extract_string(elem, 'order_id') AS BIGINT) AS id,
         json_extract_string(elem, 'order_status') AS status,
         try_strptime(json_extract_string(elem, 'operate_time'), '%Y-%m-%d %H:%M:%S') AS at_time
  FROM change_rows WHERE "table" = 'order_status_log' AND "type" = 'INSERT'
),
firsts AS (
  SELECT id, min(at_time) FILTER (WHERE status = '1002') AS paid_at, min(at_time) FILTER (WHERE status = '1004') AS shipped_at
  FROM status_log GROUP BY id
),
joined AS (
  SELECT CAST(h.create_time AS DATE) AS dt,
         CAST(epoch(f.paid_at) - epoch(h.create_time) AS BIGINT) AS to_pay,
         CAST(epoch(f.shipped_at) - epoch(h.create_time) AS BIGINT) AS to_ship
  FROM headers h LEFT JOIN firsts f ON f.id = h.id
  WHERE CAST(h.create_time AS DATE) IN (SELECT dt FROM report_days)
),
per_day AS (
  SELECT dt, count(*) AS orders, count(to_pay) AS paid, round(avg(to_pay) / 60.0, 4) AS avg_minutes_to_pay,
         count(to_ship) AS shipped, round(avg(to_ship) / 60.0, 4) AS avg_minutes_to_ship
  FROM joined GROUP BY dt
)
SELECT r.dt, coalesce(p.orders, 0) AS orders, coalesce(p.paid, 0) AS paid, p.avg_minutes_to_pay,
       coalesce(p.shipped, 0) AS shipped, p.avg_minutes_to_ship
FROM report_days r LEFT JOIN per_day p USING (dt)
