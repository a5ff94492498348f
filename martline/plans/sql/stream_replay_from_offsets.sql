WITH starts AS (SELECT * FROM (VALUES <<replay_start>>) s(p, start_offset))
SELECT topic, "partition", "offset", record_time, "key", value
FROM log_records JOIN starts ON "partition" = p WHERE "offset" >= start_offset
