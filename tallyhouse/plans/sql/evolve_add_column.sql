-- every row with the added column: NULL before July, 'mainnet' from July
SELECT id, tx_hash, source_created_at,
       CASE WHEN source_created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'mainnet' END AS network
FROM chain_tx
