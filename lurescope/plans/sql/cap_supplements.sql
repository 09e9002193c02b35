WITH first_copies AS (
    SELECT *
    FROM extra_emails
    WHERE label IN (0, 1) AND regexp_matches(text, '[^\s\x0b\x85\pZ]')
    QUALIFY extra_id = min(extra_id) OVER (PARTITION BY branch, text)
)
SELECT extra_id, branch,
       (row_number() OVER (PARTITION BY branch ORDER BY extra_id))::INTEGER AS seq, text, label
FROM first_copies
QUALIFY seq <= CASE branch WHEN 'legit_notices' THEN 2800 WHEN 'phish_links' THEN 2500
                           WHEN 'french_legit' THEN 3000 WHEN 'french_phish' THEN 2000 ELSE 0 END
