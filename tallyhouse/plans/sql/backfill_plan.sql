-- load windows over the time that no completed run has covered, up to 2026-01-01
WITH w AS (SELECT target_table, start_load_date AS s, end_load_date AS e FROM load_runs WHERE status = 'Complete' AND start_load_date <= end_load_date),
t AS (SELECT target_table, CASE WHEN max_days_to_load >= 1 THEN max_days_to_load ELSE 365 END AS days,
             coalesce(CAST(forced_sdt AS TIMESTAMP) AT TIME ZONE 'UTC', (SELECT min(s) FROM w WHERE w.target_table = l.target_table)) AS start,
             TIMESTAMPTZ '2026-01-01 00:00:00+00' AS stop FROM load_specs l),
ends AS (SELECT target_table, days, stop, start AS a FROM t WHERE start < stop
         UNION SELECT target_table, days, stop, w.e FROM t JOIN w USING (target_table) WHERE start < stop AND w.e > start AND w.e < stop),
gaps AS (SELECT *, least(stop, coalesce((SELECT min(s) FROM w WHERE w.target_table = ends.target_table AND w.s > a), stop)) AS b,
                row_number() OVER (PARTITION BY target_table ORDER BY a) AS gap_no
         FROM ends WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.target_table = ends.target_table AND w.s <= a AND w.e > a)),
cut AS (SELECT *, unnest(generate_series(a, b, to_days(days))) AS sdt FROM gaps)
SELECT target_table, CAST(gap_no AS INTEGER) AS gap_no, sdt, least(sdt + to_days(days), b) AS edt FROM cut WHERE sdt < b
