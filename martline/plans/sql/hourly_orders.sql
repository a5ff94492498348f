WITH <<change_rows>>, <<orders>>,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hr FROM range(24) t(h)),
day_orders AS (SELECT strftime(create_time, '%H') AS hr, total_amount FROM headers
               WHERE CAST(create_time AS DATE) = DATE '<<day>>')
SELECT h.hr, count(o.hr) AS orders, CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(26,2)) AS amount
FROM hours h LEFT JOIN day_orders o USING (hr) GROUP BY h.hr
