WITH <<page_logs>>, <<range>>, <<sessions>>,
flags AS (SELECT mid, min(dt) IN (SELECT dt FROM report_days) AS is_new FROM page_views GROUP BY mid),
views AS (SELECT f.is_new, count(*) AS pv, count(DISTINCT v.mid) AS uv
          FROM page_views v JOIN flags f USING (mid) WHERE v.dt IN (SELECT dt FROM report_days) GROUP BY f.is_new),
sess AS (SELECT f.is_new, count(*) AS n, count(*) FILTER (WHERE pages = 1) AS bounces,
                sum(during_ms) AS during_ms, sum(pages) AS pages
         FROM sessions s JOIN flags f USING (mid) WHERE s.dt IN (SELECT dt FROM report_days) GROUP BY f.is_new),
labels AS (SELECT * FROM (VALUES ('new', true), ('old', false)) l(visitor, is_new))
SELECT l.visitor, coalesce(v.pv, 0) AS pv, coalesce(v.uv, 0) AS uv,
       CASE WHEN coalesce(s.n, 0) > 0 THEN 100.0 * s.bounces / s.n ELSE 0.0 END AS bounce_rate,
       CASE WHEN coalesce(s.n, 0) > 0 THEN s.during_ms / s.n ELSE 0.0 END AS avg_during_ms,
       CASE WHEN coalesce(s.n, 0) > 0 THEN s.pages / s.n ELSE 0.0 END AS avg_pages
FROM labels l LEFT JOIN views v USING (is_new) LEFT JOIN sess s USING (is_new)
