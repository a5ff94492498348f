-- Distinct envelopes at their first occurrence, and their change rows (elements of data).
env_first AS (
  SELECT "partition", "offset", value
  FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn
        FROM change_records WHERE value IS NOT NULL)
  WHERE rn = 1
),
env_typed AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) END AS jt FROM env_first
),
env_checked AS (
  SELECT "partition", "offset", value,
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(value, '$.table') END AS "table",
         CASE WHEN jt = 'OBJECT' THEN json_extract_string(value, '$.type') END AS "type",
         CASE WHEN jt = 'OBJECT' AND json_type(value, '$.es') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(value, '$.es') AS BIGINT) END AS es,
         CASE WHEN jt = 'OBJECT' AND json_type(value, '$.pkNames') = 'ARRAY'
              THEN json_extract_string(value, '$.pkNames[0]') END AS pk_name,
         CASE
           WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
           WHEN json_type(value, '$.data') IS DISTINCT FROM 'ARRAY' OR json_array_length(value, '$.data') = 0
                OR NOT list_bool_and(list_transform(json_extract(value, '$.data[*]'), lambda x: json_type(x) = 'OBJECT'))
             THEN 'no_data'
           WHEN coalesce(json_extract_string(value, '$.table'), '') = ''
                OR coalesce(json_extract_string(value, '$.type'), '') = '' THEN 'no_table'
           WHEN json_type(value, '$.pkNames') IS DISTINCT FROM 'ARRAY' OR json_array_length(value, '$.pkNames') = 0
             THEN 'no_key'
         END AS reason
  FROM env_typed
),
change_elements AS (
  SELECT e."partition", e."offset", CAST(p.pos AS INTEGER) AS position, e."table", e."type", e.es, e.pk_name,
         json_extract(e.value, '$.data[' || p.pos || ']') AS elem
  FROM env_checked e, LATERAL (SELECT unnest(range(CAST(json_array_length(e.value, '$.data') AS BIGINT))) AS pos) p
  WHERE e.reason IS NULL
),
change_keyed AS (
  SELECT *, CASE WHEN regexp_full_match(json_extract_string(elem, pk_name), '-?[0-9]+')
                 THEN TRY_CAST(json_extract_string(elem, pk_name) AS BIGINT) END AS pk
  FROM change_elements
),
change_rows AS (
  SELECT * FROM change_keyed WHERE pk IS NOT NULL
)
