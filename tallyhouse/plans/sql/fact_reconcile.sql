-- resolved trades of the feed against those with a known instrument, which the fact holds
WITH r AS (SELECT CAST(executed_at AT TIME ZONE 'UTC' AS DATE) AS trade_date, upper(trim(symbol)) AS symbol
           FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn FROM share_trades)
           WHERE rn = 1 AND status <> 'CANCELLED'),
c AS (SELECT trade_date, symbol, count(*) AS feed, count(*) FILTER (WHERE symbol IN (SELECT symbol FROM instruments)) AS fact
      FROM r GROUP BY ALL)
SELECT trade_date, CAST(NULL AS VARCHAR) AS symbol, CAST(sum(feed) AS BIGINT) AS feed_trades, CAST(sum(fact) AS BIGINT) AS fact_trades
FROM c GROUP BY trade_date
UNION ALL SELECT trade_date, symbol, feed, fact FROM c WHERE feed <> fact
