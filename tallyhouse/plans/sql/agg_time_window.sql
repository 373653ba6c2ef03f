-- one-hour windows every 15 minutes over confirmation time, distinct transactions
WITH t AS (SELECT DISTINCT ON (id) * FROM chain_tx WHERE confirmed_at IS NOT NULL),
x AS (SELECT t.*, lower(nullif(trim(sender_address, E' \t\n\r '), '')) AS sender,
             time_bucket(INTERVAL 15 MINUTE, confirmed_at) AS q FROM t),
w AS (SELECT x.*, q - k * INTERVAL 15 MINUTE AS window_start FROM x, range(0, 4) r(k))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS tx,
       CAST(coalesce(sum(eth_amt_001), 0) AS DECIMAL(38,18)) AS amount, count(DISTINCT sender) AS senders
FROM w GROUP BY window_start
