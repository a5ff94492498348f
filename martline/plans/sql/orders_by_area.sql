WITH <<change_rows>>, <<orders>>, <<dims>>, <<range>>
SELECT p.name, count(*) AS value
FROM headers h LEFT JOIN provinces_current p ON p.id = h.province_id
WHERE CAST(h.create_time AS DATE) IN (SELECT dt FROM report_days)
GROUP BY p.name
