-- rollup of distinct transactions by contract and amount decade
WITH t AS (SELECT DISTINCT ON (id) * FROM chain_tx),
b AS (SELECT coalesce(lower(contract_addr_x), 'plain') AS contract,
             CASE WHEN eth_amt_001 IS NULL THEN 'null' WHEN eth_amt_001 = 0 THEN 'zero'
                  ELSE 'e' || CAST(greatest(-6, least(4, CAST(floor(log10(eth_amt_001)) AS INTEGER))) AS VARCHAR) END AS bucket,
             eth_amt_001 FROM t)
SELECT CAST(2 - (grouping(contract) + grouping(bucket)) AS INTEGER) AS level, contract, bucket,
       count(*) AS tx, CAST(sum(eth_amt_001) AS DECIMAL(38,18)) AS amount
FROM b GROUP BY ROLLUP (contract, bucket)
