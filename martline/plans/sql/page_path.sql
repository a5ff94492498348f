WITH <<page_logs>>, <<range>>, <<sessions>>,
moves AS (
  SELECT v.mid, v.session_no, v.k AS step, v.page_id AS source,
         lead(v.page_id) OVER (PARTITION BY v.mid, v.session_no ORDER BY v.k) AS target,
         lead(v.k) OVER (PARTITION BY v.mid, v.session_no ORDER BY v.k) AS next_k
  FROM session_views v
)
SELECT CAST(m.step AS INTEGER) AS step, m.source, m.target, count(*) AS value
FROM moves m JOIN sessions s USING (mid, session_no)
WHERE m.next_k IS NOT NULL AND s.dt IN (SELECT dt FROM report_days)
GROUP BY m.step, m.source, m.target
