WITH <<change_rows>>, <<orders>>, <<range>>, <<top_products>>
SELECT tm_name AS name, count(DISTINCT order_id) AS value FROM range_lines GROUP BY tm_name
ORDER BY value DESC, name LIMIT <<num>>
