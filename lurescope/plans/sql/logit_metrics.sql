WITH logged AS (
    SELECT DISTINCT run_name, email_id, label, logits,
           label IS NOT NULL AND len(logits) = 2 AND list_count(logits) = 2 AS valid
    FROM holdout_scores
), judged AS (
    SELECT run_name, label, (logits[2] > logits[1])::INTEGER AS predicted,
           list_max(logits) + ln(1 + exp(-abs(logits[2] - logits[1]))) - logits[label + 1] AS loss
    FROM logged
    WHERE valid
)
SELECT run_name, count(*) AS n,
       (SELECT count(*) FROM logged WHERE run_name = judged.run_name) - count(*) AS n_skipped,
       avg(loss) AS loss, avg((label = predicted)::INTEGER) AS accuracy,
       coalesce(avg(label) FILTER (predicted = 1), 0) AS precision,
       coalesce(avg(predicted) FILTER (label = 1), 0) AS recall,
       coalesce(2 * sum(label * predicted) / nullif(sum(label + predicted), 0), 0) AS f1
FROM judged
GROUP BY run_name
