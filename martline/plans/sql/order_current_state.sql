WITH <<change_rows>>, <<orders>>,
latest AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY es DESC NULLS LAST, "partition" DESC, "offset" DESC, position DESC) AS rn
  FROM headers_typed
)
SELECT id, order_status, user_id, province_id, total_amount, create_time, operate_time, es AS last_es
FROM latest WHERE rn = 1 AND "type" <> 'DELETE'
