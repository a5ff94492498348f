WITH <<page_logs>>
SELECT DISTINCT "partition", "offset", reason, CASE WHEN reason <> 'null_value' THEN value END AS value
FROM log_checked WHERE reason IS NOT NULL
