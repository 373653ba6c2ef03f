-- required_field defaults to 'unknown' where the load omitted it (rows created before July)
SELECT id, CASE WHEN source_created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'unknown' ELSE required_field END AS required_field
FROM chain_tx
