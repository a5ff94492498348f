-- Daily active devices: the earliest session entry per (dt, mid), ties by text.
dau_rows AS (
  SELECT mid, uid, ar, ch, vc, dt, hr, ts
  FROM (SELECT *, row_number() OVER (PARTITION BY dt, mid ORDER BY ts, value) AS rn
        FROM page_logs WHERE has_page AND last_page_id IS NULL)
  WHERE rn = 1
)
