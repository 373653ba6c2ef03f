-- accounts whose record as of the deliveries before October 2025 differs from today's, one row per differing column
WITH f AS (SELECT * REPLACE (lower(trim(address, E' \t\n\r ')) AS address) FROM account_updates),
source AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY address ORDER BY updated_at DESC, ingested_at DESC,
             category DESC NULLS LAST, risk_tier DESC NULLS LAST, country_code DESC NULLS LAST, kyc_status DESC NULLS LAST,
             display_label DESC NULLS LAST, source_system DESC NULLS LAST) = 1),
target AS (SELECT * FROM f WHERE ingested_at < TIMESTAMPTZ '2025-10-01 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY address ORDER BY updated_at DESC, ingested_at DESC,
             category DESC NULLS LAST, risk_tier DESC NULLS LAST, country_code DESC NULLS LAST, kyc_status DESC NULLS LAST,
             display_label DESC NULLS LAST, source_system DESC NULLS LAST) = 1),
both_sides AS (SELECT s.address, unnest([
    {'column_name': 'display_label', 'source_value': s.display_label, 'target_value': t.display_label},
    {'column_name': 'category', 'source_value': s.category, 'target_value': t.category},
    {'column_name': 'risk_tier', 'source_value': CAST(s.risk_tier AS VARCHAR), 'target_value': CAST(t.risk_tier AS VARCHAR)},
    {'column_name': 'country_code', 'source_value': s.country_code, 'target_value': t.country_code},
    {'column_name': 'kyc_status', 'source_value': s.kyc_status, 'target_value': t.kyc_status},
    {'column_name': 'source_system', 'source_value': s.source_system, 'target_value': t.source_system}]) AS x
  FROM source s JOIN target t USING (address))
SELECT address, 'changed' AS finding, x.column_name AS column_name, x.source_value AS source_value, x.target_value AS target_value
FROM both_sides WHERE x.source_value IS DISTINCT FROM x.target_value
UNION ALL SELECT address, 'missing', NULL, NULL, NULL FROM source WHERE address NOT IN (SELECT address FROM target)
UNION ALL SELECT address, 'extra', NULL, NULL, NULL FROM target WHERE address NOT IN (SELECT address FROM source)
