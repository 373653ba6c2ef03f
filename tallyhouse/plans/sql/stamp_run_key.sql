-- the window extract with the run key 42 on every row
SELECT *, CAST(42 AS BIGINT) AS etl_runs_key FROM chain_tx
WHERE source_created_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00'
   OR source_updated_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00'
