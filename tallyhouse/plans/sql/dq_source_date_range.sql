-- feed days that are missing from 2025, or lie before or after it
WITH c AS (
  SELECT 'chain_tx' AS feed, CAST(source_created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM chain_tx
  UNION ALL SELECT 'share_trades', CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) FROM share_trades
  UNION ALL SELECT 'account_updates', CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) FROM account_updates),
d AS (SELECT feed, CAST(g AS DATE) AS day
      FROM (VALUES ('chain_tx'), ('share_trades'), ('account_updates')) f(feed),
           generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(g))
SELECT feed, day, 'missing' AS finding, CAST(0 AS BIGINT) AS rows FROM (SELECT feed, day FROM d EXCEPT SELECT feed, day FROM c)
UNION ALL
SELECT feed, day, CASE WHEN day < DATE '2025-01-01' THEN 'early' ELSE 'future' END, count(*)
FROM c WHERE day NOT BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY feed, day
