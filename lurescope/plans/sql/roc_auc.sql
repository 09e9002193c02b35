WITH ranked AS (
    SELECT run_name, label,
           rank() OVER (PARTITION BY run_name ORDER BY score)
               + (count(*) OVER (PARTITION BY run_name, score) - 1) / 2 AS middle_rank
    FROM {{scored_rows}}
)
SELECT run_name, count(*) FILTER (label = 1) AS n_phish, count(*) FILTER (label = 0) AS n_legit,
       (sum(middle_rank * label) - n_phish * (n_phish + 1) / 2) / nullif(n_phish * n_legit, 0) AS auc
FROM ranked
GROUP BY run_name
