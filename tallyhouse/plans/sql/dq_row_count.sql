-- daily volume of 2025 against the trailing seven-day mean and sample deviation
WITH d AS (SELECT CAST(g AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(g)),
c AS (SELECT CAST(source_created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM chain_tx GROUP BY 1),
r AS (SELECT d.day, CAST(coalesce(c.n, 0) AS BIGINT) AS rows FROM d LEFT JOIN c USING (day)),
w AS (SELECT day, rows,
             count(rows) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS k,
             avg(rows) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS a,
             stddev_samp(rows) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS s FROM r)
SELECT day, rows, CASE WHEN k >= 2 THEN a END AS trailing_avg, CASE WHEN k >= 2 THEN s END AS trailing_stddev,
       coalesce((k >= 2 AND abs(rows - a) > 3 * s), false) OR rows = 0 AS anomaly
FROM w
