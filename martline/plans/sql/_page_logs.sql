-- Page-log records with their reject reason, and the distinct valid logs decoded.
log_typed AS (
  SELECT "partition", "offset", value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS jt
  FROM log_records
),
log_fields AS (
  SELECT *,
         CASE WHEN jt = 'OBJECT' THEN json_type(value, '$.common.mid') END AS mid_t,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(value, '$.common.mid') END AS mid_s,
         CASE WHEN jt = 'OBJECT' THEN json_type(value, '$.ts') END AS ts_t,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(value, '$.ts') END AS ts_s
  FROM log_typed
),
log_checked AS (
  SELECT "partition", "offset", value,
         CASE
           WHEN value IS NULL THEN 'null_value'
           WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
           WHEN mid_t IS DISTINCT FROM 'VARCHAR' OR mid_s = '' THEN 'no_mid'
           WHEN NOT coalesce((ts_t IN ('UBIGINT', 'BIGINT', 'INTEGER', 'UINTEGER')
                              OR (ts_t = 'VARCHAR' AND regexp_full_match(ts_s, '[0-9]+')))
                             AND TRY_CAST(ts_s AS BIGINT) IS NOT NULL, false) THEN 'bad_ts'
         END AS reason,
         mid_s AS mid, TRY_CAST(ts_s AS BIGINT) AS ts
  FROM log_fields
),
page_logs AS (
  SELECT value, mid,
         json_extract_string(value, '$.common.uid') AS uid,
         json_extract_string(value, '$.common.ar') AS ar,
         json_extract_string(value, '$.common.ch') AS ch,
         json_extract_string(value, '$.common.vc') AS vc,
         coalesce(json_type(value, '$.page') = 'OBJECT', false) AS has_page,
         CASE WHEN json_type(value, '$.page') = 'OBJECT' THEN json_extract_string(value, '$.page.page_id') END AS page_id,
         CASE WHEN json_type(value, '$.page') = 'OBJECT' THEN json_extract_string(value, '$.page.last_page_id') END AS last_page_id,
         CASE WHEN json_type(value, '$.page') = 'OBJECT' THEN json_extract_string(value, '$.page.item') END AS item,
         CASE WHEN json_type(value, '$.page') = 'OBJECT' THEN json_extract_string(value, '$.page.item_type') END AS item_type,
         CASE WHEN json_type(value, '$.page') = 'OBJECT'
                   AND regexp_full_match(json_extract_string(value, '$.page.during_time'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.page.during_time') AS BIGINT) END AS during_time,
         ts,
         CAST(epoch_ms(ts) AS DATE) AS dt,
         strftime(epoch_ms(ts), '%H') AS hr
  FROM (SELECT DISTINCT value, mid, ts FROM log_checked WHERE reason IS NULL)
),
page_views AS (
  SELECT * FROM page_logs WHERE has_page
)
