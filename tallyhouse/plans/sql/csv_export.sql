-- the CSV round trip returns chain_tx unchanged
SELECT * FROM chain_tx
