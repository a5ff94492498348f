WITH <<page_logs>>, <<range>>, <<sessions>>,
flags AS (
  SELECT v.mid, v.session_no, bool_or(v.page_id = 'cart') AS cart, bool_or(v.page_id = 'trade') AS trade
  FROM session_views v GROUP BY v.mid, v.session_no
)
SELECT s.ch, count(*) AS cart_sessions, count(*) FILTER (WHERE NOT coalesce(f.trade, false)) AS abandoned,
       count(*) FILTER (WHERE NOT coalesce(f.trade, false)) / count(*) AS abandon_rate
FROM flags f JOIN sessions s USING (mid, session_no)
WHERE f.cart AND s.dt IN (SELECT dt FROM report_days)
GROUP BY s.ch
