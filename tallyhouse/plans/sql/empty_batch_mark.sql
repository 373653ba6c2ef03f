-- hourly closed windows of 2025: count and clamped range, empty windows keep their start
WITH h AS (SELECT g AS window_start FROM generate_series(TIMESTAMPTZ '2025-01-01 00:00:00+00',
                                                          TIMESTAMPTZ '2025-12-31 23:00:00+00', INTERVAL 1 HOUR) t(g)),
m AS (SELECT h.window_start, count(c.source_created_at) AS n,
             min(least(c.source_created_at, coalesce(c.source_updated_at, c.source_created_at))) AS mn,
             max(greatest(c.source_created_at, coalesce(c.source_updated_at, c.source_created_at))) AS mx
      FROM h LEFT JOIN chain_tx c
        ON c.source_created_at BETWEEN h.window_start AND h.window_start + INTERVAL 1 HOUR
        OR c.source_updated_at BETWEEN h.window_start AND h.window_start + INTERVAL 1 HOUR
      GROUP BY h.window_start)
SELECT window_start, CAST(n AS BIGINT) AS num_of_records,
       CASE WHEN n = 0 THEN window_start ELSE greatest(mn, window_start) END AS data_min_date,
       CASE WHEN n = 0 THEN window_start ELSE least(mx, window_start + INTERVAL 1 HOUR) END AS data_max_date
FROM m
