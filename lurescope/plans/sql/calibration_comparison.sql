WITH stages AS (
    SELECT run_name, label, unnest(['before', 'after']) AS stage,
           unnest([1 / (1 + exp(-margin)), score]) AS probability
    FROM {{scored_rows}}
    WHERE margin IS NOT NULL
)
SELECT run_name, stage, count(*) AS n, avg((probability - label) ^ 2) AS brier,
       coalesce(avg((probability >= 0.35)::INTEGER) FILTER (label = 1), 0) AS recall
FROM stages
GROUP BY run_name, stage
