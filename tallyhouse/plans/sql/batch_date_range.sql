-- count and clamped change-value range of the window's batch
WITH b AS (
  SELECT * FROM chain_tx
  WHERE source_created_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00'
     OR source_updated_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00')
SELECT CAST(count(*) AS BIGINT) AS num_of_records,
       CASE WHEN count(*) = 0 THEN TIMESTAMPTZ '2025-02-01 00:00:00+00'
            ELSE greatest(least(min(source_created_at), coalesce(min(source_updated_at), min(source_created_at))),
                          TIMESTAMPTZ '2025-02-01 00:00:00+00') END AS data_min_date,
       CASE WHEN count(*) = 0 THEN TIMESTAMPTZ '2025-02-01 00:00:00+00'
            ELSE least(greatest(max(source_created_at), coalesce(max(source_updated_at), max(source_created_at))),
                       TIMESTAMPTZ '2025-03-03 00:00:00+00') END AS data_max_date,
       CAST(count(*) FILTER (WHERE source_created_at IS NULL OR source_updated_at IS NULL) AS BIGINT) AS null_change_values
FROM b
