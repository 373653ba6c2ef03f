-- the moved table holds share_trades unchanged
SELECT * FROM share_trades
