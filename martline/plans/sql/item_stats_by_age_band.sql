WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<search>>,
bands AS (SELECT * FROM (VALUES ('20岁以下'), ('20岁至29岁'), ('30岁以上')) b(name))
SELECT b.name, count(m.detail_id) AS value
FROM bands b LEFT JOIN matches m ON m.user_age IS NOT NULL AND b.name =
  CASE WHEN m.user_age < 20 THEN '20岁以下' WHEN m.user_age < 30 THEN '20岁至29岁' ELSE '30岁以上' END
GROUP BY b.name
