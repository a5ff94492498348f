WITH <<change_rows>>, <<dims>>, <<range>>,
registered AS (SELECT id FROM users_current WHERE create_time < TIMESTAMP '<<as_of>> 00:00:00'),
payers AS (
  SELECT DISTINCT TRY_CAST(json_extract_string(elem, 'user_id') AS BIGINT) AS id
  FROM change_rows
  WHERE "table" = 'payment_info' AND "type" = 'INSERT'
    AND CAST(try_strptime(json_extract_string(elem, 'create_time'), '%Y-%m-%d %H:%M:%S') AS DATE) IN (SELECT dt FROM report_days)
)
SELECT 'paid' AS name, count(*) AS value FROM registered WHERE id IN (SELECT id FROM payers)
UNION ALL
SELECT 'unpaid', count(*) FROM registered WHERE id NOT IN (SELECT id FROM payers WHERE id IS NOT NULL)
