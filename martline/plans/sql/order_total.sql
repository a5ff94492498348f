WITH <<change_rows>>, <<orders>>, <<range>>
SELECT count(*) AS order_count, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(26,2)) AS order_amount,
       count(DISTINCT user_id) AS order_user
FROM headers WHERE CAST(create_time AS DATE) IN (SELECT dt FROM report_days)
