WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<search>>
SELECT CASE user_gender WHEN 'M' THEN '男' WHEN 'F' THEN '女' END AS name, value FROM (
  SELECT user_gender, count(*) AS value FROM matches WHERE user_gender IS NOT NULL
  GROUP BY user_gender ORDER BY value DESC, user_gender LIMIT 2)
