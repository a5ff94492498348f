WITH <<change_rows>>, <<orders>>, <<range>>, <<top_products>>,
ranked AS (
  SELECT category_name AS name, count(DISTINCT order_id) AS value,
         row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, category_name) AS rk
  FROM range_lines GROUP BY category_name
)
SELECT name, value FROM ranked WHERE rk <= <<num>>
UNION ALL
SELECT 'other', count(DISTINCT order_id) FROM range_lines
WHERE category_name NOT IN (SELECT name FROM ranked WHERE rk <= <<num>>)
HAVING count(*) > 0
