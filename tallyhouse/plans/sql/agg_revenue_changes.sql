-- revenue totals counted anew after every delivery day, and where they differ from the day before
WITH days AS (SELECT DISTINCT CAST(ingested_at AS DATE) AS delivery_date FROM share_trades),
known AS (SELECT delivery_date, t.* FROM days JOIN (SELECT DISTINCT * FROM share_trades) t ON CAST(t.ingested_at AS DATE) <= delivery_date
          QUALIFY row_number() OVER (PARTITION BY delivery_date, trade_id ORDER BY ingested_at DESC) = 1),
counted AS (SELECT delivery_date, CAST(executed_at AS DATE) AS trade_date, currency, count(*) AS trades,
                   sum(CAST(quantity AS DECIMAL(19,4)) * price) AS notional, sum(coalesce(commission, 0)) AS commission
            FROM known WHERE status <> 'CANCELLED' GROUP BY ALL),
grid AS (SELECT * FROM days CROSS JOIN (SELECT DISTINCT trade_date, currency FROM counted)),
filled AS (SELECT g.*, coalesce(c.trades, 0) AS trades, CAST(coalesce(c.notional, 0) AS DECIMAL(38,8)) AS notional,
                  CAST(coalesce(c.commission, 0) AS DECIMAL(38,2)) AS commission
           FROM grid g LEFT JOIN counted c ON c.delivery_date = g.delivery_date AND c.trade_date = g.trade_date
                                          AND c.currency IS NOT DISTINCT FROM g.currency),
compared AS (SELECT *, trades - lag(trades, 1, 0) OVER w AS trades_delta, notional - coalesce(lag(notional) OVER w, 0) AS notional_delta,
                    commission - coalesce(lag(commission) OVER w, 0) AS commission_delta
             FROM filled WINDOW w AS (PARTITION BY trade_date, currency ORDER BY delivery_date))
SELECT * FROM compared WHERE trades_delta <> 0 OR notional_delta <> 0 OR commission_delta <> 0
