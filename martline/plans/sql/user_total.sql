WITH <<change_rows>>, <<orders>>, <<dims>>, <<range>>,
registered AS (SELECT * FROM users_current WHERE create_time < TIMESTAMP '<<as_of>> 00:00:00'),
range_orders AS (SELECT * FROM headers WHERE CAST(create_time AS DATE) IN (SELECT dt FROM report_days)),
first_orders AS (SELECT user_id, min(create_time) AS first_time FROM headers WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT (SELECT count(*) FROM registered) AS user_total,
       (SELECT count(DISTINCT user_id) FROM range_orders) AS order_user_total,
       (SELECT count(*) FROM registered WHERE CAST(create_time AS DATE) IN (SELECT dt FROM report_days)) AS new_user_count,
       (SELECT count(*) FROM first_orders WHERE CAST(first_time AS DATE) IN (SELECT dt FROM report_days)) AS new_order_user_count,
       CAST(CASE WHEN (SELECT count(DISTINCT user_id) FROM range_orders) > 0
            THEN round((SELECT sum(total_amount) FROM range_orders) / (SELECT count(DISTINCT user_id) FROM range_orders), 2)
            END AS DECIMAL(16,2)) AS pct
