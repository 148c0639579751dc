WITH completions AS (SELECT * FROM run_log WHERE step = 'pipeline_gold' AND status = 'SUCCESS')
SELECT min(e.id) AS first_error_id, arg_min(e.step, e.id) AS failed_step, arg_min(e.execution_time, e.id) AS started_at,
       count(*) AS errors, later.execution_time AS recovered_at,
       date_diff('microsecond', earlier.execution_time, later.execution_time) / 1e6 AS stale_seconds
FROM (SELECT * FROM run_log WHERE status = 'ERROR') e
ASOF LEFT JOIN completions earlier ON e.id > earlier.id
ASOF LEFT JOIN completions later ON e.id < later.id
GROUP BY earlier.id, earlier.execution_time, later.execution_time
