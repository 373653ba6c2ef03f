-- per feed and event day: rows, largest delay in hours, rows later than 24 hours (exact repeats once)
WITH d AS (
  SELECT 'chain_tx' AS feed, CAST(confirmed_at AT TIME ZONE 'UTC' AS DATE) AS day,
         (epoch_us(source_created_at) - epoch_us(confirmed_at)) / 3600000000.0 AS delay
  FROM (SELECT DISTINCT ON (id) * FROM chain_tx WHERE confirmed_at IS NOT NULL)
  UNION ALL
  SELECT 'share_trades', CAST(executed_at AT TIME ZONE 'UTC' AS DATE),
         (epoch_us(ingested_at) - epoch_us(executed_at)) / 3600000000.0 FROM (SELECT DISTINCT * FROM share_trades)
  UNION ALL
  SELECT 'account_updates', CAST(updated_at AT TIME ZONE 'UTC' AS DATE),
         (epoch_us(ingested_at) - epoch_us(updated_at)) / 3600000000.0 FROM (SELECT DISTINCT * FROM account_updates))
SELECT feed, day, count(*) AS rows, CAST(max(delay) AS DOUBLE) AS max_delay_hours,
       count(*) FILTER (WHERE delay > 24) AS late_rows
FROM d GROUP BY feed, day
