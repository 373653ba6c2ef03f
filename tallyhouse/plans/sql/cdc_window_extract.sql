-- chain_tx rows with either change column in the closed window [2025-02-01, 2025-03-03] UTC
SELECT * FROM chain_tx
WHERE source_created_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00'
   OR source_updated_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00'
