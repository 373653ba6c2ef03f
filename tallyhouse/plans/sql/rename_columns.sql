-- chain_tx with source names renamed to target names, values unchanged
SELECT id, blck_nbr_raw_val AS raw_number_value, tx_hash AS tax_hash, eth_amt_001 AS ethereum_amount,
       source_created_at, source_updated_at, transaction_index, gas_limit, sender_address,
       contract_addr_x AS contract_address, input_data, metadata, event_date, confirmed_at,
       f_is_vld_bool AS is_valid, raw_id_str, raw_value_float, dirty_text, unique_key_test, required_field
FROM chain_tx
