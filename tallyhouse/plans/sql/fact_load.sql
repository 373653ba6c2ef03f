-- revenue fact: resolved non-cancelled trades with a known instrument, USD commission as of the trade date
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn
                          FROM share_trades) WHERE rn = 1 AND status <> 'CANCELLED'),
n AS (SELECT CAST(executed_at AT TIME ZONE 'UTC' AS DATE) AS trade_date, upper(trim(account_ref)) AS account_ref,
             upper(trim(symbol)) AS symbol, currency, quantity, price, commission FROM r),
fx AS (SELECT currency, rate_date, usd_per_unit FROM (
         SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS rn
         FROM fx_rates WHERE usd_per_unit IS NOT NULL) WHERE rn = 1),
c AS (SELECT n.*, CASE WHEN n.currency = 'USD' THEN 1.0 ELSE fx.usd_per_unit END AS rate
      FROM n ASOF LEFT JOIN fx ON n.currency = fx.currency AND n.trade_date >= fx.rate_date),
k AS (SELECT symbol, CAST(row_number() OVER (ORDER BY symbol) AS BIGINT) AS instrument_key
      FROM (SELECT DISTINCT symbol FROM instruments))
SELECT trade_date, account_ref, c.symbol, currency, instrument_key, count(*) AS trades,
       CAST(sum(quantity) AS DECIMAL(38,4)) AS quantity, CAST(sum(quantity * price) AS DECIMAL(38,8)) AS notional,
       CAST(sum(commission) AS DECIMAL(38,2)) AS commission, sum(CAST(commission AS DOUBLE) * rate) AS commission_usd
FROM c JOIN k USING (symbol) GROUP BY ALL
