-- each distinct transaction with the sender's account version valid at confirmation time
WITH f AS (SELECT * REPLACE (lower(trim(address, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS address) FROM account_updates),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY address, updated_at ORDER BY ingested_at DESC,
             category DESC NULLS LAST, risk_tier DESC NULLS LAST, country_code DESC NULLS LAST,
             kyc_status DESC NULLS LAST, display_label DESC NULLS LAST, source_system DESC NULLS LAST) AS rn FROM f)
      WHERE rn = 1),
c AS (SELECT *, lag(row(category, risk_tier, country_code, kyc_status)) OVER (PARTITION BY address ORDER BY updated_at) AS prev,
             row_number() OVER (PARTITION BY address ORDER BY updated_at) AS pos FROM u),
s AS (SELECT address, updated_at AS valid_from, risk_tier, country_code FROM c
      WHERE pos = 1 OR prev IS DISTINCT FROM row(category, risk_tier, country_code, kyc_status)),
v AS (SELECT *, lead(valid_from) OVER (PARTITION BY address ORDER BY valid_from) AS valid_to,
             CAST(row_number() OVER (PARTITION BY address ORDER BY valid_from) AS INTEGER) AS version_no FROM s),
t AS (SELECT DISTINCT id, lower(nullif(trim(sender_address, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '')) AS sender, confirmed_at FROM chain_tx)
SELECT t.id, t.sender, t.confirmed_at, v.version_no, v.risk_tier, v.country_code
FROM t LEFT JOIN v ON v.address = t.sender AND v.valid_from <= t.confirmed_at
                  AND (v.valid_to IS NULL OR t.confirmed_at < v.valid_to)
