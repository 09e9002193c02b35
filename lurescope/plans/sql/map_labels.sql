WITH spellings AS (
    SELECT source, coalesce(label, '') AS raw_label, count(*) AS n_rows,
           lower(regexp_replace(raw_label, '^[\s\x0b\x85\pZ]+|[\s\x0b\x85\pZ]+$', '', 'g')) AS word
    FROM raw_emails
    GROUP BY source, raw_label
)
SELECT source, raw_label,
       CASE
           WHEN regexp_full_match(word, '[+-]?[0-9]+(\.[0-9]+)?') THEN (word::DOUBLE > 0)::INTEGER
           WHEN word IN ('phishing', 'phish', 'spam', 'fraud', 'malicious', 'phishing email',
                         'true', 'yes') THEN 1
           WHEN word IN ('legitimate', 'legit', 'ham', 'safe', 'normal', 'benign', 'safe email',
                         'false', 'no') THEN 0
       END AS label,
       n_rows
FROM spellings
