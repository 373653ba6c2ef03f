-- latest version per tx_hash: updated desc NULLs last, created desc, numeric id desc
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY tx_hash ORDER BY source_updated_at DESC NULLS LAST,
         source_created_at DESC NULLS LAST, CAST(id AS DECIMAL(38,0)) DESC NULLS LAST, id DESC) AS rn
  FROM chain_tx) WHERE rn = 1
