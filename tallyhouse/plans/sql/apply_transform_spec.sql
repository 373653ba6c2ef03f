-- the fixed cleaning spec applied to every chain_tx row, with the first failing step
WITH t AS (SELECT *, trim(blck_nbr_raw_val, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS a_txt, trim(transaction_index, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS b_txt,
                  trim(raw_id_str, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS c_txt, trim(raw_value_float, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS f_txt, trim(event_date, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS e_txt
           FROM chain_tx),
p AS (SELECT *,
         CASE WHEN TRY_CAST(a_txt AS DECIMAL(38,18)) = floor(TRY_CAST(a_txt AS DECIMAL(38,18)))
              THEN TRY_CAST(TRY_CAST(a_txt AS DECIMAL(38,18)) AS BIGINT) END AS a_val,
         CASE WHEN TRY_CAST(b_txt AS DECIMAL(38,18)) = floor(TRY_CAST(b_txt AS DECIMAL(38,18)))
              THEN TRY_CAST(TRY_CAST(b_txt AS DECIMAL(38,18)) AS INTEGER) END AS b_val,
         CASE WHEN TRY_CAST(c_txt AS DECIMAL(38,18)) = floor(TRY_CAST(c_txt AS DECIMAL(38,18)))
              THEN TRY_CAST(TRY_CAST(c_txt AS DECIMAL(38,18)) AS BIGINT) END AS c_val,
         CASE WHEN f_txt IS NULL OR f_txt = '' OR regexp_full_match(lower(f_txt), '[+-]?nan') THEN NULL
              WHEN regexp_full_match(f_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f_txt AS DOUBLE) END AS f_val,
         NOT (f_txt IS NULL OR f_txt = '' OR regexp_full_match(lower(f_txt), '[+-]?nan')
              OR regexp_full_match(f_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS f_bad,
         CAST(coalesce(
           CASE WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(e_txt, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(e_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(e_txt, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(e_txt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(e_txt, '%m/%d/%Y') END) AS DATE) AS e_val,
         CASE WHEN metadata IS NULL THEN false WHEN NOT coalesce(json_valid(metadata), false) THEN true
              WHEN json_type(metadata) = 'OBJECT' THEN len(json_keys(metadata)) <> len(list_distinct(json_keys(metadata)))
              ELSE false END AS j_bad
       FROM t),
q AS (SELECT *,
         coalesce(e_txt <> '' AND e_val IS NULL, false) AS e_bad,
         coalesce(a_txt <> '' AND a_val IS NULL, false) AS a_bad,
         coalesce(b_txt <> '' AND b_val IS NULL, false) AS b_bad,
         coalesce(c_txt <> '' AND c_val IS NULL, false) AS c_bad
       FROM p)
SELECT id, a_val AS raw_number_value, tx_hash AS tax_hash, eth_amt_001 AS ethereum_amount, b_val AS transaction_index,
       gas_limit, nullif(trim(sender_address, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') AS sender_address, contract_addr_x AS contract_address,
       replace(input_data, '\', '') AS input_data, metadata, e_val AS event_date, f_is_vld_bool AS is_valid,
       CAST(c_val AS VARCHAR) AS raw_id_str, CAST(f_val AS VARCHAR) AS raw_value_float,
       CASE WHEN regexp_replace(dirty_text, '[\r\n\t]+', ' ', 'g') IN ('', 'nan') THEN NULL
            ELSE regexp_replace(dirty_text, '[\r\n\t]+', ' ', 'g') END AS dirty_text,
       unique_key_test, required_field, confirmed_at, source_created_at, source_updated_at,
       CASE WHEN e_bad THEN 'dates' WHEN a_bad OR b_bad OR c_bad THEN 'int' WHEN f_bad THEN 'float' END AS failed_step
FROM q
