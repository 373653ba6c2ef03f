-- raw_value_float as double: blanks and NaN spellings NULL, other non-numeric text flagged
WITH t AS (SELECT id, trim(raw_value_float, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS s FROM chain_tx)
SELECT id,
       CASE WHEN s IS NULL OR s = '' OR regexp_full_match(lower(s), '[+-]?nan') THEN NULL
            WHEN regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS value,
       coalesce(NOT (s IS NULL OR s = '' OR regexp_full_match(lower(s), '[+-]?nan'))
                AND NOT regexp_full_match(s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS bad
FROM t
