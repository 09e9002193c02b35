WITH cut_offs AS (
    SELECT DISTINCT run_name, score AS threshold, (sum(label) OVER flagged)::BIGINT AS tp,
           (sum(1 - label) OVER flagged)::BIGINT AS fp,
           sum(label) OVER (PARTITION BY run_name) AS n_phish
    FROM {{scored_rows}}
    WINDOW flagged AS (PARTITION BY run_name ORDER BY score DESC)
)
SELECT run_name, threshold, tp, fp, tp / (tp + fp) AS precision, tp / n_phish AS recall
FROM cut_offs
WHERE n_phish > 0 AND 100 * tp >= 95 * n_phish
QUALIFY threshold = max(threshold) OVER (PARTITION BY run_name)
