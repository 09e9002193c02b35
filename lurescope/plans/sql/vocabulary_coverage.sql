WITH per_mail AS (
    SELECT email_id, sum(tf) AS terms, sum(tf) FILTER (idf IS NOT NULL) AS known
    FROM {{term_counts}} LEFT JOIN model_terms USING (term)
    GROUP BY email_id
)
SELECT coalesce(lang, 'unknown') AS lang, label, count(*) AS n_emails,
       coalesce(sum(terms), 0)::BIGINT AS n_terms, coalesce(sum(known), 0)::BIGINT AS n_known,
       coalesce(sum(known), 0) / sum(terms) AS coverage, count(*) FILTER (known IS NULL) AS n_blind
FROM {{usable_corpus}} LEFT JOIN per_mail USING (email_id)
GROUP BY 1, 2
