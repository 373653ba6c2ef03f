-- per target: last successful run end, hours since 2026-01-01, stale over 48 hours
WITH l AS (SELECT target_table, max(script_execution_end_time) AS last_success FROM load_runs
           WHERE status = 'Complete' GROUP BY target_table)
SELECT s.target_table, l.last_success,
       CAST(epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_success) AS DOUBLE) / 3600000000.0 AS lag_hours,
       l.last_success IS NULL OR (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(l.last_success)) / 3600000000.0 > 48 AS stale
FROM load_specs s LEFT JOIN l USING (target_table)
