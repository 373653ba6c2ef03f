-- hashes created before July numbered 1.. in text order; other hashes numbered above them in text order
WITH e AS (SELECT DISTINCT tx_hash FROM chain_tx
           WHERE tx_hash IS NOT NULL AND source_created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
ek AS (SELECT tx_hash, row_number() OVER (ORDER BY tx_hash) AS k FROM e),
n AS (SELECT DISTINCT tx_hash FROM chain_tx WHERE tx_hash IS NOT NULL AND tx_hash NOT IN (SELECT tx_hash FROM e)),
nk AS (SELECT tx_hash, (SELECT coalesce(max(k), 0) FROM ek) + row_number() OVER (ORDER BY tx_hash) AS k FROM n)
SELECT tx_hash AS tax_hash, CAST(k AS BIGINT) AS chain_transfers_key FROM ek
UNION ALL SELECT tx_hash, CAST(k AS BIGINT) FROM nk
