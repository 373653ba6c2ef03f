-- violations of five declared constraints (SQL NULL rules)
WITH t AS (SELECT s.*, i.symbol AS known FROM share_trades s LEFT JOIN (SELECT DISTINCT symbol FROM instruments) i USING (symbol)),
c AS (SELECT count(*) FILTER (WHERE trade_id IS NULL OR ingested_at IS NULL)
             + count(*) FILTER (WHERE trade_id IS NOT NULL AND ingested_at IS NOT NULL)
             - count(DISTINCT row(trade_id, ingested_at)) FILTER (WHERE trade_id IS NOT NULL AND ingested_at IS NOT NULL) AS c1,
             count(*) FILTER (WHERE symbol IS NULL) AS c2,
             count(*) FILTER (WHERE symbol IS NOT NULL AND known IS NULL) AS c3,
             count(*) FILTER (WHERE quantity <= 0) AS c4,
             count(*) FILTER (WHERE commission < 0) AS c5 FROM t)
SELECT CAST(ordinal AS INTEGER) AS ordinal, constraint_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 1 AS ordinal, 'pk_trade' AS constraint_name, c1 AS v FROM c UNION ALL SELECT 2, 'nn_symbol', c2 FROM c
  UNION ALL SELECT 3, 'fk_symbol', c3 FROM c UNION ALL SELECT 4, 'ck_quantity', c4 FROM c
  UNION ALL SELECT 5, 'ck_commission', c5 FROM c)
