-- The last INSERT of each payment in change order.
payments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT pk AS id, es,
           CASE WHEN regexp_full_match(json_extract_string(elem, 'order_id'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(elem, 'order_id') AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(json_extract_string(elem, 'user_id'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(elem, 'user_id') AS BIGINT) END AS user_id,
           json_extract_string(elem, 'payment_type') AS payment_type,
           json_extract_string(elem, 'payment_status') AS payment_status,
           coalesce(TRY_CAST(json_extract_string(elem, 'total_amount') AS DECIMAL(16,2)), 0) AS total_amount,
           try_strptime(json_extract_string(elem, 'create_time'), '%Y-%m-%d %H:%M:%S') AS create_time,
           try_strptime(json_extract_string(elem, 'callback_time'), '%Y-%m-%d %H:%M:%S') AS callback_time,
           row_number() OVER (PARTITION BY pk ORDER BY es DESC NULLS LAST, "partition" DESC, "offset" DESC, position DESC) AS rn
    FROM change_rows WHERE "table" = 'payment_info' AND "type" = 'INSERT') WHERE rn = 1
)
