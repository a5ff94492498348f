WITH <<change_rows>>,
per_record AS (
  SELECT "partition", "offset", value, CASE WHEN json_valid(value) THEN json_type(value) END AS jt
  FROM change_records
),
record_rejects AS (
  SELECT DISTINCT "partition", "offset", CAST(NULL AS INTEGER) AS position,
         CASE WHEN jt = 'OBJECT' THEN nullif(json_extract_string(value, '$.table'), '') END AS "table",
         CASE
           WHEN value IS NULL THEN 'null_value'
           WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
           WHEN json_type(value, '$.data') IS DISTINCT FROM 'ARRAY' OR json_array_length(value, '$.data') = 0
                OR NOT list_bool_and(list_transform(json_extract(value, '$.data[*]'), lambda x: json_type(x) = 'OBJECT'))
             THEN 'no_data'
           WHEN coalesce(json_extract_string(value, '$.table'), '') = ''
                OR coalesce(json_extract_string(value, '$.type'), '') = '' THEN 'no_table'
           WHEN json_type(value, '$.pkNames') IS DISTINCT FROM 'ARRAY' OR json_array_length(value, '$.pkNames') = 0
             THEN 'no_key'
         END AS reason
  FROM per_record
)
SELECT * FROM record_rejects WHERE reason IS NOT NULL
UNION ALL
SELECT "partition", "offset", position, "table", 'bad_key' AS reason FROM change_keyed WHERE pk IS NULL
