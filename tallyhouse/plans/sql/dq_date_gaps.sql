-- expected but absent publication days per currency
WITH p AS (SELECT DISTINCT currency, rate_date FROM fx_rates),
s AS (SELECT currency, min(rate_date) AS lo, max(rate_date) AS hi FROM p GROUP BY currency),
e AS (SELECT currency, CAST(d AS DATE) AS missing_date FROM s, generate_series(lo, hi, INTERVAL 1 DAY) g(d)
      WHERE currency = 'ETH' OR isodow(d) <= 5)
SELECT currency, missing_date FROM e
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.currency = e.currency AND p.rate_date = e.missing_date)
