WITH <<page_logs>>, <<dau>>,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hr FROM range(24) t(h))
SELECT h.hr,
       count(d.mid) FILTER (WHERE d.dt = DATE '<<day>>') AS dau_td,
       count(d.mid) FILTER (WHERE d.dt = DATE '<<day>>' - INTERVAL 1 DAY) AS dau_yd,
       (SELECT count(*) FROM dau_rows WHERE dt = DATE '<<day>>') AS dau_total
FROM hours h LEFT JOIN dau_rows d ON d.hr = h.hr AND d.dt IN (DATE '<<day>>', DATE '<<day>>' - INTERVAL 1 DAY)
GROUP BY h.hr
