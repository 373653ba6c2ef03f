-- input_data without backslashes
SELECT id, replace(input_data, '\', '') AS input_data FROM chain_tx
