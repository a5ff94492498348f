WITH <<change_rows>>, <<snapshot_cells>>,
writes AS (
  SELECT 'DIM_USER_INFO' AS dim_table, id, CASE WHEN "column" = 'id_t' THEN 'id' ELSE "column" END AS "column", value,
         0 AS src, CAST(NULL AS BIGINT) AS es, CAST(NULL AS INTEGER) AS p, CAST(NULL AS BIGINT) AS o, CAST(NULL AS INTEGER) AS q
  FROM user_cells
  UNION ALL
  SELECT 'DIM_BASE_PROVINCE', id, CASE WHEN "column" = 'id_t' THEN 'id' ELSE "column" END, value, 0, NULL, NULL, NULL, NULL
  FROM province_cells
  UNION ALL
  SELECT 'DIM_' || upper(c."table"), c.pk, k.key, coalesce(json_extract_string(c.elem, k.key), ''), 1,
         c.es, c."partition", c."offset", c.position
  FROM change_rows c, LATERAL (SELECT unnest(json_keys(c.elem)) AS key) k
  WHERE c."table" IN ('user_info', 'base_province')
)
SELECT dim_table, id, "column",
       arg_max(value, struct_pack(src := src, es := es, p := p, o := o, q := q)) AS value
FROM writes GROUP BY dim_table, id, "column"
