-- run 1 loads trades delivered before July at 2025-07-01, run 2 merges July at 2025-08-01
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn
           FROM share_trades WHERE ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') WHERE rn = 1),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn
      FROM share_trades WHERE ingested_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
                          AND ingested_at < TIMESTAMPTZ '2025-08-01 00:00:00+00') WHERE rn = 1),
tk AS (SELECT *, row_number() OVER (ORDER BY trade_id) AS trade_key FROM t),
nk AS (SELECT trade_id, (SELECT max(trade_key) FROM tk) + row_number() OVER (ORDER BY trade_id) AS trade_key
       FROM b WHERE trade_id NOT IN (SELECT trade_id FROM t))
SELECT CAST(1 AS BIGINT) AS etl_runs_key, CAST(trade_key AS BIGINT) AS trade_key, trade_id, account_ref, symbol, side,
       quantity, price, commission, currency, venue, status, executed_at, ingested_at,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS created_at, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS modified_at
FROM tk WHERE trade_id NOT IN (SELECT trade_id FROM b)
UNION ALL
SELECT CAST(2 AS BIGINT), CAST(coalesce(tk.trade_key, nk.trade_key) AS BIGINT), b.trade_id, b.account_ref, b.symbol, b.side,
       b.quantity, b.price, b.commission, b.currency, b.venue, b.status, b.executed_at, b.ingested_at,
       CASE WHEN tk.trade_id IS NULL THEN TIMESTAMPTZ '2025-08-01 00:00:00+00' ELSE TIMESTAMPTZ '2025-07-01 00:00:00+00' END,
       TIMESTAMPTZ '2025-08-01 00:00:00+00'
FROM b LEFT JOIN tk ON tk.trade_id = b.trade_id LEFT JOIN nk ON nk.trade_id = b.trade_id
