WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<payments>>
SELECT p.id AS payment_id, l.id AS detail_id, p.order_id, p.user_id, p.payment_type, p.payment_status,
       p.total_amount AS payment_amount, p.create_time AS payment_time, p.callback_time,
       l.sku_id, l.sku_name, l.sku_num, l.split_total_amount, e.province_name, e.user_age, e.user_gender
FROM payments p LEFT JOIN lines l ON l.order_id = p.order_id LEFT JOIN enriched_headers e ON e.id = p.order_id
