-- input_data with every backslash doubled
SELECT id, replace(input_data, '\', '\\') AS input_data FROM chain_tx
