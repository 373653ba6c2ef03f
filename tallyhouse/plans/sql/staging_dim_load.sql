-- distinct account feed rows delivered in [2025-06-01, 2025-07-01] UTC
SELECT DISTINCT * FROM account_updates
WHERE ingested_at BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
