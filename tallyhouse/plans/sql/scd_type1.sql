-- current state per member (address trimmed and lower-cased)
WITH f AS (SELECT * REPLACE (lower(trim(address, E' \t\n\r ')) AS address) FROM account_updates),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY updated_at DESC, ingested_at DESC,
             category DESC NULLS LAST, risk_tier DESC NULLS LAST, country_code DESC NULLS LAST, kyc_status DESC NULLS LAST,
             display_label DESC NULLS LAST, source_system DESC NULLS LAST) AS rn FROM f) WHERE rn = 1),
s AS (SELECT address, min(updated_at) AS first_seen, max(updated_at) AS last_updated,
             count(DISTINCT row(display_label, category, risk_tier, country_code, kyc_status, source_system,
                                updated_at, ingested_at)) AS updates FROM f GROUP BY address)
SELECT l.address, display_label, category, risk_tier, country_code, kyc_status, source_system,
       first_seen, last_updated, CAST(updates AS BIGINT) AS updates FROM l JOIN s USING (address)
