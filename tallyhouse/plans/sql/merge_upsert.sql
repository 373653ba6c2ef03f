-- July batch upserted into the trades delivered before July, by trade_id
WITH t AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn
           FROM share_trades WHERE ingested_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') WHERE rn = 1),
b AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn
      FROM share_trades WHERE ingested_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'
                          AND ingested_at < TIMESTAMPTZ '2025-08-01 00:00:00+00') WHERE rn = 1)
SELECT * FROM b UNION ALL SELECT * FROM t WHERE trade_id NOT IN (SELECT trade_id FROM b)
