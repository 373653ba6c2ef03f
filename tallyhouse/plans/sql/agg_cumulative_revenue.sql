-- daily and running USD commission per venue for every day of 2025
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn
                          FROM share_trades) WHERE rn = 1 AND status <> 'CANCELLED'),
n AS (SELECT CAST(executed_at AT TIME ZONE 'UTC' AS DATE) AS trade_date, coalesce(upper(trim(venue)), 'UNKNOWN') AS source,
             currency, commission FROM r),
fx AS (SELECT currency, rate_date, usd_per_unit FROM (
         SELECT *, row_number() OVER (PARTITION BY currency, rate_date ORDER BY published_at DESC) AS rn
         FROM fx_rates WHERE usd_per_unit IS NOT NULL) WHERE rn = 1),
c AS (SELECT n.*, CAST(n.commission AS DOUBLE) * CASE WHEN n.currency = 'USD' THEN 1.0 ELSE fx.usd_per_unit END AS usd
      FROM n ASOF LEFT JOIN fx ON n.currency = fx.currency AND n.trade_date >= fx.rate_date),
d AS (SELECT source, trade_date AS day, sum(usd) AS usd FROM c GROUP BY ALL),
cal AS (SELECT s.source, CAST(g AS DATE) AS day FROM (SELECT DISTINCT source FROM n) s,
        generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(g))
SELECT cal.day, cal.source, coalesce(d.usd, 0.0) AS daily_usd,
       sum(coalesce(d.usd, 0.0)) OVER (PARTITION BY cal.source ORDER BY cal.day) AS cumulative_usd
FROM cal LEFT JOIN d USING (source, day)
