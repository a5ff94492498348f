WITH records AS (SELECT * FROM log_records UNION ALL SELECT * FROM change_records)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM records GROUP BY topic, "partition"
