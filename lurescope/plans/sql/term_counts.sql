-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma are seen to first.
WITH lowered AS (
    SELECT email_id, replace(text, 'İ', 'i' || chr(775)) AS dotted,
           lower(regexp_replace(dotted, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM corpus
), token_lists AS (
    SELECT email_id, regexp_extract_all(text, '[\pL\pN_]{2,}') AS tokens FROM lowered
), tokens AS (
    SELECT email_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
    FROM token_lists
), words AS (
    SELECT * FROM tokens
    WHERE token NOT IN (SELECT entry FROM word_lists WHERE list_name = 'stop_word')
), terms AS (
    SELECT email_id, token AS term FROM words
    UNION ALL
    SELECT email_id, token || ' ' || lead(token) OVER (PARTITION BY email_id ORDER BY position)
    FROM words
)
SELECT email_id, term, count(*)::INTEGER AS tf
FROM terms
WHERE term IS NOT NULL
GROUP BY email_id, term
