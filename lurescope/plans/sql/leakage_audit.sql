WITH training AS (
    SELECT text, label FROM {{usable_corpus}} ANTI JOIN holdout_scores USING (email_id)
), held_out AS (
    SELECT run_name, mail.label IS NULL AS missing,
           EXISTS (FROM training WHERE text = mail.text) AS leaked,
           EXISTS (FROM training WHERE text = mail.text AND label <> mail.label) AS other_label
    FROM (SELECT DISTINCT run_name, email_id FROM holdout_scores)
    LEFT JOIN corpus AS mail USING (email_id)
)
SELECT run_name, count(*) AS n_held_out, count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (leaked) AS n_leaked, count(*) FILTER (other_label) AS n_other_label,
       NOT bool_or(missing OR leaked) AS passed
FROM held_out
GROUP BY run_name
