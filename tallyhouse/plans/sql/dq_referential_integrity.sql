-- trade symbols without an instrument
SELECT symbol, count(*) AS rows, min(executed_at) AS first_executed_at FROM share_trades
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL)
GROUP BY symbol
