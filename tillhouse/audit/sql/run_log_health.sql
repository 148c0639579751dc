WITH timed AS (
    SELECT *, CASE WHEN lag(status) OVER by_id = 'SUCCESS'
                    AND lag(step) OVER by_id = CASE step WHEN 'pipeline_silver' THEN 'pipeline_bronze'
                                                         WHEN 'pipeline_gold' THEN 'pipeline_silver' END
                   THEN date_diff('microsecond', lag(execution_time) OVER by_id, execution_time) / 1e6 END AS seconds
    FROM run_log WINDOW by_id AS (ORDER BY id)
)
SELECT execution_time::DATE AS log_day, step, count(*) AS runs, count(*) FILTER (status = 'ERROR') AS errors,
       max(execution_time) FILTER (status = 'SUCCESS') AS last_success, avg(seconds) AS mean_seconds,
       max(seconds) AS max_seconds
FROM timed
GROUP BY ALL
