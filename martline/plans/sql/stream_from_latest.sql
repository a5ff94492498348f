WITH records AS (SELECT * FROM log_records UNION ALL SELECT * FROM change_records)
SELECT topic, "partition", max("offset") + 1 AS start_offset FROM records GROUP BY topic, "partition"
