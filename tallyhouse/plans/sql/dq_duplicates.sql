-- repeated (address, updated_at) keys of the account feed
SELECT address, updated_at, count(*) AS rows,
       count(DISTINCT row(address, display_label, category, risk_tier, country_code, kyc_status, source_system,
                          updated_at, ingested_at)) AS distinct_rows,
       count(DISTINCT row(address, display_label, category, risk_tier, country_code, kyc_status, source_system,
                          updated_at, ingested_at)) > 1 AS conflicting
FROM account_updates GROUP BY address, updated_at HAVING count(*) > 1
