WITH <<page_logs>>, <<range>>,
steps AS (SELECT * FROM (VALUES (1, 'home'), (2, 'good_detail'), (3, 'cart'), (4, 'trade'), (5, 'payment')) s(step, page_id)),
devices AS (
  SELECT s.step, s.page_id, count(DISTINCT v.mid) AS devices
  FROM steps s LEFT JOIN page_views v ON v.page_id = s.page_id AND v.dt IN (SELECT dt FROM report_days)
  GROUP BY s.step, s.page_id
)
SELECT step, page_id, devices,
       CASE WHEN (SELECT devices FROM devices WHERE step = 1) > 0
            THEN devices / (SELECT devices FROM devices WHERE step = 1) END AS rate
FROM devices
