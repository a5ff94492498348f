WITH <<change_rows>>, <<orders>>, <<range>>, <<top_products>>
SELECT spu_name AS name, count(DISTINCT order_id) AS value FROM range_lines GROUP BY spu_name
ORDER BY value DESC, name LIMIT <<num>>
