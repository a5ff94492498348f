WITH <<snapshot_cells>>,
sku_text AS (
  SELECT id, CAST(id AS VARCHAR) AS id_t, CAST(spu_id AS VARCHAR) AS spu_id, CAST(price AS VARCHAR) AS price,
         sku_name, sku_desc, CAST(weight AS VARCHAR) AS weight, CAST(tm_id AS VARCHAR) AS tm_id,
         CAST(category3_id AS VARCHAR) AS category3_id, sku_default_img, CAST(is_sale AS VARCHAR) AS is_sale,
         strftime(create_time, '%Y-%m-%d %H:%M:%S') AS create_time, spu_name, tm_name, category_name
  FROM sku_info
),
sku_cells AS (
  SELECT id, "column", value FROM (UNPIVOT sku_text ON id_t, spu_id, price, sku_name, sku_desc, weight, tm_id,
                                    category3_id, sku_default_img, is_sale, create_time, spu_name, tm_name, category_name
                                    INTO NAME "column" VALUE value)
),
cells AS (
  SELECT 'base_province' AS "table", * FROM province_cells
  UNION ALL SELECT 'user_info', * FROM user_cells
  UNION ALL SELECT 'sku_info', * FROM sku_cells
)
SELECT "table", 'INSERT' AS "type", id AS pk,
       map_from_entries(list({'k': CASE WHEN "column" = 'id_t' THEN 'id' ELSE "column" END, 'v': value})) AS "row"
FROM cells GROUP BY "table", id
