-- dirty_text with CR/LF/tab runs collapsed to one space; '' and 'nan' to NULL
SELECT id, CASE WHEN s IN ('', 'nan') THEN NULL ELSE s END AS dirty_text
FROM (SELECT id, regexp_replace(dirty_text, '[\r\n\t]+', ' ', 'g') AS s FROM chain_tx)
