-- Typed order headers and lines, and the last INSERT of each id in change order.
headers_typed AS (
  SELECT "partition", "offset", position, "type", es, pk AS id,
         CASE WHEN regexp_full_match(json_extract_string(elem, 'province_id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(elem, 'province_id') AS BIGINT) END AS province_id,
         CASE WHEN regexp_full_match(json_extract_string(elem, 'user_id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(elem, 'user_id') AS BIGINT) END AS user_id,
         json_extract_string(elem, 'order_status') AS order_status,
         coalesce(TRY_CAST(json_extract_string(elem, 'total_amount') AS DECIMAL(16,2)), 0) AS total_amount,
         coalesce(TRY_CAST(json_extract_string(elem, 'activity_reduce_amount') AS DECIMAL(16,2)), 0) AS activity_reduce_amount,
         coalesce(TRY_CAST(json_extract_string(elem, 'coupon_reduce_amount') AS DECIMAL(16,2)), 0) AS coupon_reduce_amount,
         coalesce(TRY_CAST(json_extract_string(elem, 'original_total_amount') AS DECIMAL(16,2)), 0) AS original_total_amount,
         coalesce(TRY_CAST(json_extract_string(elem, 'feight_fee') AS DECIMAL(16,2)), 0) AS feight_fee,
         coalesce(TRY_CAST(json_extract_string(elem, 'feight_fee_reduce') AS DECIMAL(16,2)), 0) AS feight_fee_reduce,
         try_strptime(json_extract_string(elem, 'create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
         try_strptime(json_extract_string(elem, 'operate_time'), '%Y-%m-%d %H:%M:%S') AS operate_time,
         try_strptime(json_extract_string(elem, 'expire_time'), '%Y-%m-%d %H:%M:%S') AS expire_time,
         try_strptime(json_extract_string(elem, 'refundable_time'), '%Y-%m-%d %H:%M:%S') AS refundable_time
  FROM change_rows WHERE "table" = 'order_info'
),
lines_typed AS (
  SELECT "partition", "offset", position, "type", es, pk AS id,
         CASE WHEN regexp_full_match(json_extract_string(elem, 'order_id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(elem, 'order_id') AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(json_extract_string(elem, 'sku_id'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(elem, 'sku_id') AS BIGINT) END AS sku_id,
         CASE WHEN regexp_full_match(json_extract_string(elem, 'sku_num'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(elem, 'sku_num') AS BIGINT) END AS sku_num,
         json_extract_string(elem, 'sku_name') AS sku_name,
         coalesce(TRY_CAST(json_extract_string(elem, 'order_price') AS DECIMAL(16,2)), 0) AS order_price,
         coalesce(TRY_CAST(json_extract_string(elem, 'split_total_amount') AS DECIMAL(16,2)), 0) AS split_total_amount,
         coalesce(TRY_CAST(json_extract_string(elem, 'split_activity_amount') AS DECIMAL(16,2)), 0) AS split_activity_amount,
         coalesce(TRY_CAST(json_extract_string(elem, 'split_coupon_amount') AS DECIMAL(16,2)), 0) AS split_coupon_amount,
         try_strptime(json_extract_string(elem, 'create_time'), '%Y-%m-%d %H:%M:%S') AS create_time
  FROM change_rows WHERE "table" = 'order_detail'
),
headers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY es DESC NULLS LAST, "partition" DESC, "offset" DESC, position DESC) AS rn
    FROM headers_typed WHERE "type" = 'INSERT') WHERE rn = 1
),
lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY es DESC NULLS LAST, "partition" DESC, "offset" DESC, position DESC) AS rn
    FROM lines_typed WHERE "type" = 'INSERT') WHERE rn = 1
),
pairs AS (
  SELECT l.id AS detail_id, l.order_id, h.create_time AS header_time, l.create_time AS line_time,
         CAST(epoch(l.create_time) - epoch(h.create_time) AS BIGINT) AS gap_seconds
  FROM headers h JOIN lines l ON l.order_id = h.id
  WHERE abs(epoch(l.create_time) - epoch(h.create_time)) <= 600
)
