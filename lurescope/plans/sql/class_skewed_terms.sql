WITH counts AS (
    SELECT term, count(*) FILTER (label = 1) AS n_phish, count(*) FILTER (label = 0) AS n_legit
    FROM {{term_counts}} JOIN corpus USING (email_id)
    GROUP BY term
    HAVING count(*) >= 2
), leaning AS (
    SELECT 1 AS label, *, (n_phish + 1) / (n_legit + 1) AS skew FROM counts
    UNION ALL
    SELECT 0, *, (n_legit + 1) / (n_phish + 1) FROM counts
)
SELECT label, (row_number() OVER by_skew)::INTEGER AS rank, term, n_phish, n_legit, skew
FROM leaning
WINDOW by_skew AS (PARTITION BY label ORDER BY skew DESC, n_phish + n_legit DESC, term)
QUALIFY rank <= 100
