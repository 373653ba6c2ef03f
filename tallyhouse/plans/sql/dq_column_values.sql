-- value rules of the trade feed over non-NULL values
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, CAST(checked AS BIGINT) AS checked,
       CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
  SELECT 1 AS ordinal, 'quantity' AS column_name, count(quantity) AS checked,
         count(*) FILTER (WHERE quantity IS NOT NULL AND NOT (quantity > 0 AND quantity < 1000000)) AS violations FROM share_trades
  UNION ALL SELECT 2, 'price', count(price), count(*) FILTER (WHERE price IS NOT NULL AND NOT price > 0) FROM share_trades
  UNION ALL SELECT 3, 'side', count(side), count(*) FILTER (WHERE side IS NOT NULL AND side NOT IN ('BUY', 'SELL')) FROM share_trades
  UNION ALL SELECT 4, 'currency', count(currency),
         count(*) FILTER (WHERE currency IS NOT NULL AND NOT regexp_full_match(currency, '[A-Z]{3}')) FROM share_trades
  UNION ALL SELECT 5, 'symbol', count(symbol),
         count(*) FILTER (WHERE symbol IS NOT NULL AND NOT regexp_full_match(symbol, '[A-Z]{1,6}')) FROM share_trades
  UNION ALL SELECT 6, 'account_ref', count(account_ref),
         count(*) FILTER (WHERE account_ref IS NOT NULL AND NOT regexp_full_match(account_ref, 'ACC-[0-9]{9}')) FROM share_trades
  UNION ALL SELECT 7, 'status', count(status),
         count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('FILLED', 'PARTIAL', 'CANCELLED', 'CORRECTED')) FROM share_trades)
