WITH <<change_rows>>, <<orders>>, <<payments>>,
line_worth AS (SELECT order_id, sum(order_price * coalesce(sku_num, 0)) AS worth FROM lines GROUP BY order_id),
paid AS (SELECT order_id, sum(total_amount) AS paid FROM payments GROUP BY order_id),
named AS (SELECT order_id FROM lines UNION SELECT order_id FROM payments)
SELECT n.order_id, 'no_header' AS problem, CAST(NULL AS DECIMAL(38,2)) AS expected,
       CAST(coalesce(w.worth, 0) AS DECIMAL(38,2)) AS found
FROM named n LEFT JOIN line_worth w ON w.order_id IS NOT DISTINCT FROM n.order_id
WHERE NOT EXISTS (SELECT 1 FROM headers h WHERE h.id = n.order_id)
UNION ALL
SELECT h.id, 'lines', h.original_total_amount, coalesce(w.worth, 0)
FROM headers h LEFT JOIN line_worth w ON w.order_id = h.id WHERE h.original_total_amount <> coalesce(w.worth, 0)
UNION ALL
SELECT h.id, 'payment', h.total_amount, p.paid FROM headers h JOIN paid p ON p.order_id = h.id WHERE h.total_amount <> p.paid
