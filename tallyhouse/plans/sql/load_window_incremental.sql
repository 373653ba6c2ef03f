-- incremental windows with now = 2026-01-01 00:00 UTC and the full-mode fallback
WITH m AS (SELECT target_table, arg_max_null(data_max_date, etl_runs_key) AS mark
           FROM load_runs WHERE status = 'Complete' GROUP BY target_table),
s AS (SELECT l.target_table, coalesce(l.max_days_to_load, 365) AS n, m.mark,
             CAST(l.forced_sdt AS TIMESTAMP) AT TIME ZONE 'UTC' AS forced,
             CASE WHEN l.increment_sdt THEN m.mark + INTERVAL 1 DAY ELSE m.mark END AS inc_sdt
      FROM load_specs l LEFT JOIN m USING (target_table) WHERE l.load_type = 'I'),
w AS (SELECT *, least(TIMESTAMPTZ '2026-01-01 00:00:00+00', inc_sdt + n * INTERVAL 1 DAY) AS inc_edt FROM s)
SELECT target_table,
       CASE WHEN mark IS NOT NULL THEN inc_sdt ELSE forced END AS sdt,
       CASE WHEN mark IS NOT NULL THEN inc_edt ELSE forced + n * INTERVAL 1 DAY END AS edt,
       CASE WHEN mark IS NOT NULL AND inc_sdt > inc_edt THEN 'ahead'
            WHEN mark IS NOT NULL THEN 'ok'
            WHEN forced IS NOT NULL THEN 'fallback_full'
            ELSE 'no_start' END AS status
FROM w
