-- per target: the Complete run with the highest key and its data_max_date
SELECT target_table, max(etl_runs_key) AS etl_runs_key, arg_max_null(data_max_date, etl_runs_key) AS mark
FROM load_runs WHERE status = 'Complete' GROUP BY target_table
