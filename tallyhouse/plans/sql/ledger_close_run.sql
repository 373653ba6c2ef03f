-- runs left In Progress closed as Error at 2026-01-01 00:00 UTC
SELECT etl_runs_key, load_type, sources, script_version, environment, target_database, target_table,
       'Error' AS status, start_load_date, end_load_date, script_execution_start_time, created_at, num_of_records,
       prev_max_date, data_min_date, data_max_date, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS script_execution_end_time,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS modified_at
FROM load_runs WHERE status = 'In Progress'
