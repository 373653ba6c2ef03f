-- dirty_text renamed to memo, gas_limit as decimal(20,0), unique_key_test dropped
SELECT id, blck_nbr_raw_val, tx_hash, eth_amt_001, source_created_at, source_updated_at, transaction_index,
       CAST(gas_limit AS DECIMAL(20,0)) AS gas_limit, sender_address, contract_addr_x, input_data, metadata,
       event_date, confirmed_at, f_is_vld_bool, raw_id_str, raw_value_float, dirty_text AS memo, required_field
FROM chain_tx
