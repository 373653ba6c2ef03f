-- surplus rows over five key sets, NULL keys equal
SELECT 1 AS ordinal, 'chain_tx' AS table_name, 'tx_hash' AS key_columns, count(*) AS rows,
       count(DISTINCT row(tx_hash)) AS distinct_keys, count(*) - count(DISTINCT row(tx_hash)) AS surplus FROM chain_tx
UNION ALL SELECT 2, 'chain_tx', 'unique_key_test', count(*), count(DISTINCT row(unique_key_test)),
       count(*) - count(DISTINCT row(unique_key_test)) FROM chain_tx
UNION ALL SELECT 3, 'chain_tx', 'id', count(*), count(DISTINCT row(id)), count(*) - count(DISTINCT row(id)) FROM chain_tx
UNION ALL SELECT 4, 'share_trades', 'trade_id', count(*), count(DISTINCT row(trade_id)),
       count(*) - count(DISTINCT row(trade_id)) FROM share_trades
UNION ALL SELECT 5, 'share_trades', 'trade_id, ingested_at', count(*), count(DISTINCT row(trade_id, ingested_at)),
       count(*) - count(DISTINCT row(trade_id, ingested_at)) FROM share_trades
