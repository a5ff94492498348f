WITH <<change_rows>>, <<orders>>, <<dims>>, <<enrich>>, <<search>>
SELECT CAST(user_age AS VARCHAR) AS name, value FROM (
  SELECT user_age, count(*) AS value FROM matches WHERE user_age IS NOT NULL
  GROUP BY user_age ORDER BY value DESC, user_age LIMIT 2)
