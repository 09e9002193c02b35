WITH judged AS (
    SELECT *, score >= threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest([20, 35, 50, 60]) AS threshold_pct FROM {{scored_rows}})
)
SELECT run_name, threshold_pct,
       count(*) FILTER (label = 0 AND NOT flagged) AS tn,
       count(*) FILTER (label = 0 AND flagged) AS fp,
       count(*) FILTER (label = 1 AND NOT flagged) AS fn,
       count(*) FILTER (label = 1 AND flagged) AS tp,
       coalesce(avg(label) FILTER (flagged), 0) AS precision,
       coalesce(avg(flagged::INTEGER) FILTER (label = 1), 0) AS recall
FROM judged
GROUP BY run_name, threshold_pct
