WITH <<change_rows>>,
ids AS (
  SELECT 'DIM_USER_INFO' AS dim_table, id FROM user_info
  UNION SELECT 'DIM_USER_INFO', pk FROM change_rows WHERE "table" = 'user_info'
  UNION SELECT 'DIM_BASE_PROVINCE', id FROM base_province
  UNION SELECT 'DIM_BASE_PROVINCE', pk FROM change_rows WHERE "table" = 'base_province'
)
SELECT dim_table, id, reverse(lpad(CAST(id AS VARCHAR), CAST(greatest(10, length(CAST(id AS VARCHAR))) AS INTEGER), '0')) AS row_key FROM ids
