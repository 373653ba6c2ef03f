-- resolved, non-cancelled trades aggregated at (day, account, symbol, currency)
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY ingested_at DESC) AS rn
                          FROM share_trades) WHERE rn = 1 AND status <> 'CANCELLED'),
n AS (SELECT CAST(executed_at AT TIME ZONE 'UTC' AS DATE) AS trade_date, upper(trim(account_ref)) AS account_ref,
             upper(trim(symbol)) AS symbol, currency, upper(trim(side)) AS side, quantity, price, commission FROM r)
SELECT trade_date, account_ref, symbol, currency, count(*) AS trades,
       CAST(sum(CASE WHEN side = 'BUY' THEN quantity ELSE 0 END) AS DECIMAL(38,4)) AS buy_quantity,
       CAST(sum(CASE WHEN side = 'SELL' THEN quantity ELSE 0 END) AS DECIMAL(38,4)) AS sell_quantity,
       CAST(sum(quantity * price) AS DECIMAL(38,8)) AS notional,
       CAST(sum(commission) AS DECIMAL(38,2)) AS commission
FROM n GROUP BY ALL
