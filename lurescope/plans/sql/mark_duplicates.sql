SELECT email_id, min(email_id) OVER copies AS first_id,
       arg_min(label, email_id) OVER copies AS first_label, count(*) OVER copies AS n_copies,
       email_id <> min(email_id) OVER copies AS is_duplicate
FROM corpus
WINDOW copies AS (PARTITION BY coalesce(text, ''))
