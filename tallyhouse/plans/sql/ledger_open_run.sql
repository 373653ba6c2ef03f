-- an In Progress run for every loadable target, keys above the ledger's in target order, now = 2026-01-01
WITH m AS (SELECT target_table, arg_max_null(data_max_date, etl_runs_key) AS mark
           FROM load_runs WHERE status = 'Complete' GROUP BY target_table),
s AS (SELECT l.*, coalesce(l.max_days_to_load, 365) AS n, m.mark,
             CAST(l.forced_sdt AS TIMESTAMP) AT TIME ZONE 'UTC' AS forced,
             CASE WHEN l.increment_sdt THEN m.mark + INTERVAL 1 DAY ELSE m.mark END AS inc_sdt
      FROM load_specs l LEFT JOIN m USING (target_table)),
w AS (SELECT target_table, load_type AS spec_type, sources,
             CASE WHEN load_type = 'F' THEN coalesce(forced, mark)
                  WHEN mark IS NOT NULL THEN inc_sdt ELSE forced END AS sdt,
             CASE WHEN load_type = 'F' THEN coalesce(forced, mark) + n * INTERVAL 1 DAY
                  WHEN mark IS NOT NULL THEN least(TIMESTAMPTZ '2026-01-01 00:00:00+00', inc_sdt + n * INTERVAL 1 DAY)
                  ELSE forced + n * INTERVAL 1 DAY END AS edt,
             CASE WHEN load_type = 'I' AND mark IS NULL THEN 'F' ELSE load_type END AS load_type
      FROM s),
o AS (SELECT * FROM w WHERE sdt IS NOT NULL AND sdt <= edt)
SELECT CAST((SELECT max(etl_runs_key) FROM load_runs) + row_number() OVER (ORDER BY target_table) AS BIGINT) AS etl_runs_key,
       load_type, sources, '1.0.0' AS script_version, 'production' AS environment, 'dwh' AS target_database, target_table,
       'In Progress' AS status, sdt AS start_load_date, edt AS end_load_date,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS script_execution_start_time, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at,
       CAST(NULL AS BIGINT) AS num_of_records, CAST(NULL AS TIMESTAMPTZ) AS prev_max_date, CAST(NULL AS TIMESTAMPTZ) AS data_min_date,
       CAST(NULL AS TIMESTAMPTZ) AS data_max_date, CAST(NULL AS TIMESTAMPTZ) AS script_execution_end_time,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS modified_at
FROM o
