WITH <<change_rows>>, <<orders>>
SELECT CAST(l.create_time AS DATE) AS dt, s.tm_name, count(*) AS lines,
       CAST(sum(coalesce(l.sku_num, 0)) AS BIGINT) AS sku_num, sum(l.split_total_amount) AS amount
FROM lines l LEFT JOIN sku_info s ON s.id = l.sku_id GROUP BY ALL
