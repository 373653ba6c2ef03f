-- month-over-month change per sender over distinct 2025 transactions
WITH t AS (SELECT DISTINCT ON (id) * FROM chain_tx),
x AS (SELECT lower(nullif(trim(sender_address, E' \t\n\r '), '')) AS sender,
             CAST(date_trunc('month', source_created_at AT TIME ZONE 'UTC') AS DATE) AS month,
             coalesce(eth_amt_001, 0) AS amt FROM t),
m AS (SELECT sender, month, count(*) AS tx, CAST(sum(amt) AS DECIMAL(38,18)) AS amount FROM x
      WHERE sender IS NOT NULL AND year(month) = 2025 GROUP BY ALL),
k AS (SELECT sender, month FROM m UNION
      SELECT sender, CAST(month + INTERVAL 1 MONTH AS DATE) FROM m WHERE year(month + INTERVAL 1 MONTH) = 2025)
SELECT k.sender, k.month, CAST(coalesce(c.tx, 0) AS BIGINT) AS tx, CAST(coalesce(c.amount, 0) AS DECIMAL(38,18)) AS amount,
       CASE WHEN k.month <> DATE '2025-01-01' THEN CAST(coalesce(c.tx, 0) - coalesce(p.tx, 0) AS BIGINT) END AS tx_delta,
       CASE WHEN k.month <> DATE '2025-01-01' THEN CAST(coalesce(c.amount, 0) - coalesce(p.amount, 0) AS DECIMAL(38,18)) END AS amount_delta
FROM k LEFT JOIN m c ON c.sender = k.sender AND c.month = k.month
LEFT JOIN m p ON p.sender = k.sender AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = k.month
