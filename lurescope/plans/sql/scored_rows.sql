SELECT DISTINCT run_name, email_id, label, margin, score
FROM holdout_scores
WHERE label IS NOT NULL AND score IS NOT NULL
