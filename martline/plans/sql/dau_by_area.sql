WITH <<page_logs>>, <<dau>>, <<change_rows>>, <<dims>>,
areas AS (SELECT area_code AS ar, min(name) AS name FROM provinces_current WHERE area_code IS NOT NULL GROUP BY area_code)
SELECT a.name, count(*) AS dau
FROM dau_rows d LEFT JOIN areas a USING (ar)
WHERE d.dt = DATE '<<day>>'
GROUP BY a.name
