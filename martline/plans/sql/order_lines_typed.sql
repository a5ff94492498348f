WITH <<change_rows>>, <<orders>>
SELECT "partition", "offset", position, "type", es, id, order_id, sku_id, sku_num, sku_name, order_price,
       split_total_amount, split_activity_amount, split_coupon_amount, create_time
FROM lines_typed
