-- per target: runs by status, error rate, loaded rows, mean duration of Complete runs
SELECT target_table, count(*) AS runs,
       count(*) FILTER (WHERE status = 'Complete') AS complete,
       count(*) FILTER (WHERE status = 'Error') AS errors,
       count(*) FILTER (WHERE status = 'In Progress') AS in_progress,
       CAST(count(*) FILTER (WHERE status = 'Error') AS DOUBLE) / count(*) AS error_rate,
       CAST(sum(num_of_records) FILTER (WHERE status = 'Complete') AS BIGINT) AS rows_loaded,
       avg((epoch_us(script_execution_end_time) - epoch_us(script_execution_start_time)) / 1e6)
           FILTER (WHERE status = 'Complete') AS mean_seconds,
       max(script_execution_start_time) AS last_run_start
FROM load_runs GROUP BY target_table
