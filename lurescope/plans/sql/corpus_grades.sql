WITH mails AS (
    SELECT coalesce(source, 'unknown') AS source, coalesce(lang, 'unknown') AS lang,
           coalesce(text, '') AS text, label
    FROM corpus
), profile AS (
    SELECT source, lang, count(*) AS total,
           count(*) FILTER (label = 1) AS n_phish, count(*) FILTER (label = 0) AS n_legit,
           avg(length(text)) AS avg_len, count(*) - count(DISTINCT text) AS n_dup,
           count(*) FILTER (NOT regexp_matches(text, '[^\s\x0b\x85\pZ]')) AS n_empty
    FROM mails
    GROUP BY GROUPING SETS ((source, lang), ())
), tenths AS (
    SELECT *,
           CASE WHEN total >= 10000 THEN 300 WHEN total >= 5000 THEN 250 WHEN total >= 2000 THEN 180
                WHEN total >= 500 THEN 100 WHEN total >= 100 THEN 40 ELSE 0 END AS for_size,
           round_even(250 * (total - abs(2 * n_phish - total)) / total, 0) AS for_balance,
           round_even(200 * (total - n_dup) / total, 0) AS for_copies,
           round_even(150 * (total - n_empty) / total, 0) AS for_blanks,
           CASE WHEN avg_len >= 200 THEN 100 WHEN avg_len >= 100 THEN 70 WHEN avg_len >= 50 THEN 40
                WHEN avg_len >= 20 THEN 20 ELSE 0 END AS for_length
    FROM profile
)
SELECT source, lang, total, n_phish, n_legit, avg_len, n_dup, n_empty,
       for_size / 10 AS size_points, for_balance / 10 AS balance_points,
       for_copies / 10 AS duplicate_points, for_blanks / 10 AS empty_points,
       for_length / 10 AS length_points,
       round_even((for_size + for_balance + for_copies + for_blanks + for_length) / 10, 0)::INTEGER
           AS solidity,
       CASE WHEN solidity >= 80 THEN 'solide pour un premier modèle'
            WHEN solidity >= 60 THEN 'correct, utilisable avec prudence'
            WHEN solidity >= 40 THEN 'fragile, à améliorer avant de conclure'
            ELSE 'insuffisant, ne pas se fier aux résultats' END AS verdict
FROM tenths
