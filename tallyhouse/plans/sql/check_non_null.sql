-- NULL counts of the required columns in list order
WITH c AS (SELECT count(*) FILTER (WHERE tx_hash IS NULL) AS a, count(*) FILTER (WHERE source_created_at IS NULL) AS b,
                  count(*) FILTER (WHERE source_updated_at IS NULL) AS c, count(*) FILTER (WHERE required_field IS NULL) AS d,
                  count(*) FILTER (WHERE eth_amt_001 IS NULL) AS e FROM chain_tx)
SELECT CAST(ordinal AS INTEGER) AS ordinal, column_name, CAST(nulls AS BIGINT) AS nulls, nulls = 0 AS passed FROM (
  SELECT 1 AS ordinal, 'tx_hash' AS column_name, a AS nulls FROM c
  UNION ALL SELECT 2, 'source_created_at', b FROM c
  UNION ALL SELECT 3, 'source_updated_at', c FROM c
  UNION ALL SELECT 4, 'required_field', d FROM c
  UNION ALL SELECT 5, 'eth_amt_001', e FROM c)
