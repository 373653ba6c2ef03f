-- consecutive runs of a target that did not complete, and the next run that did
WITH r AS (SELECT target_table, etl_runs_key, script_execution_start_time AS t, status = 'Complete' AS ok,
                  row_number() OVER (PARTITION BY target_table ORDER BY script_execution_start_time, etl_runs_key) AS n
           FROM load_runs),
s AS (SELECT a.* FROM r a LEFT JOIN r b ON a.target_table = b.target_table AND b.n = a.n - 1
      WHERE NOT a.ok AND coalesce(b.ok, true)),
e AS (SELECT s.*, (SELECT min(n) FROM r WHERE r.target_table = s.target_table AND r.n > s.n AND r.ok) AS stop FROM s),
f AS (SELECT e.*, (SELECT t FROM r WHERE r.target_table = e.target_table AND r.n = e.stop) AS recovered_at,
             coalesce(stop, (SELECT max(n) + 1 FROM r WHERE r.target_table = e.target_table)) - n AS failed_runs FROM e)
SELECT target_table, CAST(row_number() OVER (PARTITION BY target_table ORDER BY n) AS INTEGER) AS outage_no,
       etl_runs_key AS first_run_key, failed_runs, t AS started_at, recovered_at,
       (epoch_us(recovered_at) - epoch_us(t)) / 3600000000.0 AS hours
FROM f
