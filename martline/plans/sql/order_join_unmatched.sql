WITH <<change_rows>>, <<orders>>
SELECT 'line' AS side, l.id, l.order_id, l.create_time,
       CASE WHEN l.order_id IN (SELECT id FROM headers) THEN 'out_of_window' ELSE 'no_partner' END AS reason
FROM lines l WHERE l.id NOT IN (SELECT detail_id FROM pairs)
UNION ALL
SELECT 'header' AS side, h.id, h.id AS order_id, h.create_time,
       CASE WHEN h.id IN (SELECT order_id FROM lines WHERE order_id IS NOT NULL) THEN 'out_of_window' ELSE 'no_partner' END
FROM headers h WHERE h.id NOT IN (SELECT order_id FROM pairs)
