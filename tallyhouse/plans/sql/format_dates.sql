-- event_date parsed from yyyy-MM-dd, yyyy-MM-dd HH:mm:ss or MM/dd/yyyy, written as yyyy-MM-dd
WITH t AS (SELECT id, event_date AS s FROM chain_tx),
p AS (SELECT id, s, coalesce(
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d') END,
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END,
        CASE WHEN regexp_full_match(s, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y') END) AS d FROM t)
SELECT id, strftime(d, '%Y-%m-%d') AS event_date, coalesce(s <> '' AND d IS NULL, false) AS bad FROM p
