-- daily USD revenue by sector and exchange over the fact and the instruments
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn
                          FROM share_trades) WHERE rn = 1 AND status <> 'CANCELLED'),
n AS (SELECT CAST(executed_at AT TIME ZONE 'UTC' AS DATE) AS trade_date, upper(trim(account_ref)) AS account_ref,
             upper(trim(symbol)) AS symbol, currency, commission FROM r),
fx AS (SELECT currency, rate_date, usd_per_unit FROM (
         SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS rn
         FROM fx_rates WHERE usd_per_unit IS NOT NULL) WHERE rn = 1),
c AS (SELECT n.*, CASE WHEN n.currency = 'USD' THEN 1.0 ELSE fx.usd_per_unit END AS rate
      FROM n ASOF LEFT JOIN fx ON n.currency = fx.currency AND n.trade_date >= fx.rate_date),
f AS (SELECT trade_date, account_ref, symbol, currency, count(*) AS trades,
             sum(CAST(commission AS DOUBLE) * rate) AS commission_usd
      FROM c WHERE symbol IN (SELECT symbol FROM instruments) GROUP BY ALL)
SELECT trade_date, i.sector, i.exchange_mic, CAST(sum(trades) AS BIGINT) AS trades, sum(commission_usd) AS revenue_usd,
       count(DISTINCT account_ref) AS accounts
FROM f JOIN instruments i USING (symbol) GROUP BY ALL
