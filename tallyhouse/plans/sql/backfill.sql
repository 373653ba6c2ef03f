-- backfill of 2025 in 30-day windows: rows, clamped data range and validation status per window
WITH win AS (SELECT CAST(i AS INTEGER) AS window_no,
                    TIMESTAMPTZ '2025-01-01 00:00:00+00' + i * INTERVAL 30 DAY AS sdt,
                    least(TIMESTAMPTZ '2026-01-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00' + (i + 1) * INTERVAL 30 DAY) AS edt
             FROM range(0, 1000) r(i)
             WHERE TIMESTAMPTZ '2025-01-01 00:00:00+00' + i * INTERVAL 30 DAY < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
t AS (SELECT *, trim(blck_nbr_raw_val, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS a_txt, trim(transaction_index, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS b_txt,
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
       FROM p),
b AS (SELECT win.window_no, q.*,
             e_bad OR a_bad OR b_bad OR c_bad OR f_bad OR j_bad OR tx_hash IS NULL
               OR source_created_at IS NULL OR source_updated_at IS NULL AS bad
      FROM win JOIN q ON (q.source_created_at BETWEEN win.sdt AND win.edt) OR (q.source_updated_at BETWEEN win.sdt AND win.edt)),
s AS (SELECT window_no, count(*) AS n,
             min(least(source_created_at, coalesce(source_updated_at, source_created_at))) AS mn,
             max(greatest(source_created_at, coalesce(source_updated_at, source_created_at))) AS mx,
             count(*) FILTER (WHERE bad) + count(*) - count(DISTINCT row(tx_hash)) AS problems
      FROM b GROUP BY window_no)
SELECT win.window_no, win.sdt, win.edt, CAST(coalesce(s.n, 0) AS BIGINT) AS rows_extracted,
       CASE WHEN s.n IS NULL THEN win.sdt ELSE greatest(s.mn, win.sdt) END AS data_min_date,
       CASE WHEN s.n IS NULL THEN win.sdt ELSE least(s.mx, win.edt) END AS data_max_date,
       CASE WHEN coalesce(s.problems, 0) > 0 THEN 'Error' ELSE 'Complete' END AS status
FROM win LEFT JOIN s USING (window_no)
