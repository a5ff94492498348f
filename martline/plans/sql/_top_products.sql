-- Range lines joined to the product catalog.
range_lines AS (
  SELECT l.order_id, s.category_name, s.spu_name, s.tm_name
  FROM lines l JOIN sku_info s ON s.id = l.sku_id
  WHERE CAST(l.create_time AS DATE) IN (SELECT dt FROM report_days)
)
