-- nine pre-load checks of the default window's batch, one row each
WITH t AS (SELECT *, trim(blck_nbr_raw_val, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS a_txt, trim(transaction_index, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS b_txt,
                  trim(raw_id_str, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS c_txt, trim(raw_value_float, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS f_txt, trim(event_date, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS e_txt
           FROM (SELECT * FROM chain_tx
  WHERE source_created_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00'
     OR source_updated_at BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-03 00:00:00+00')),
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
       FROM p),
c AS (SELECT count(*) FILTER (WHERE tx_hash IS NULL) AS v1, count(*) FILTER (WHERE source_updated_at IS NULL) AS v2,
             count(*) - count(DISTINCT row(tx_hash)) AS v3, count(*) FILTER (WHERE e_bad) AS v4,
             count(*) FILTER (WHERE a_bad) AS v5, count(*) FILTER (WHERE b_bad) AS v6, count(*) FILTER (WHERE c_bad) AS v7,
             count(*) FILTER (WHERE f_bad) AS v8, count(*) FILTER (WHERE j_bad) AS v9 FROM q)
SELECT CAST(ordinal AS INTEGER) AS ordinal, check_name, column_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 1 AS ordinal, 'not_null' AS check_name, 'tx_hash' AS column_name, v1 AS v FROM c
  UNION ALL SELECT 2, 'not_null', 'source_updated_at', v2 FROM c UNION ALL SELECT 3, 'unique', 'tx_hash', v3 FROM c
  UNION ALL SELECT 4, 'dates', 'event_date', v4 FROM c UNION ALL SELECT 5, 'int', 'blck_nbr_raw_val', v5 FROM c
  UNION ALL SELECT 6, 'int', 'transaction_index', v6 FROM c UNION ALL SELECT 7, 'int', 'raw_id_str', v7 FROM c
  UNION ALL SELECT 8, 'float', 'raw_value_float', v8 FROM c UNION ALL SELECT 9, 'json', 'metadata', v9 FROM c)
