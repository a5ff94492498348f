WITH <<change_rows>>, <<orders>>,
line_counts AS (SELECT order_id, count(*) AS n FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT coalesce(h.id, c.order_id) AS order_id, h.id IS NOT NULL AS has_header, coalesce(c.n, 0) AS lines,
       CASE WHEN h.id IS NOT NULL AND c.n IS NOT NULL THEN 'matched'
            WHEN h.id IS NOT NULL THEN 'header_only' ELSE 'line_only' END AS status
FROM headers h FULL OUTER JOIN line_counts c ON c.order_id = h.id
