-- confirmed_at and the UTC creation day shifted by -7 days
SELECT id, confirmed_at - INTERVAL 7 DAY AS confirmed_shifted,
       CAST(CAST(source_created_at AT TIME ZONE 'UTC' AS DATE) - INTERVAL 7 DAY AS DATE) AS created_day_shifted
FROM chain_tx
