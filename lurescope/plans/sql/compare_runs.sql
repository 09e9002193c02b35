WITH judged AS (
    SELECT DISTINCT run_name, email_id,
           label = (CASE WHEN score IS NOT NULL THEN score >= 0.5
                         WHEN len(logits) = 2 THEN logits[2] > logits[1] END)::INTEGER AS correct
    FROM holdout_scores
    WHERE correct IS NOT NULL
)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_shared,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b_right,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong
FROM judged AS a JOIN judged AS b ON a.email_id = b.email_id AND a.run_name < b.run_name
GROUP BY run_a, run_b
