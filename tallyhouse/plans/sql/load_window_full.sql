-- full-mode windows: forced date at 00:00 UTC, else the mark, plus N days
WITH m AS (SELECT target_table, arg_max_null(data_max_date, etl_runs_key) AS mark
           FROM load_runs WHERE status = 'Complete' GROUP BY target_table),
s AS (SELECT l.target_table, coalesce(l.max_days_to_load, 365) AS n,
             coalesce(CAST(l.forced_sdt AS TIMESTAMP) AT TIME ZONE 'UTC', m.mark) AS sdt
      FROM load_specs l LEFT JOIN m USING (target_table) WHERE l.load_type = 'F')
SELECT target_table, sdt, sdt + n * INTERVAL 1 DAY AS edt,
       CASE WHEN sdt IS NULL THEN 'no_start' ELSE 'ok' END AS status
FROM s
