WITH judged AS (
    SELECT run_name, label, (score >= 0.5)::INTEGER AS predicted, unnest([0, 1]) AS class
    FROM {{scored_rows}}
), classes AS (
    SELECT run_name, ['legitimate', 'phishing'][class + 1] AS line,
           count(*) FILTER (label = class AND predicted = class) AS hits,
           count(*) FILTER (predicted = class) AS called,
           count(*) FILTER (label = class) AS support,
           coalesce(hits / nullif(called, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * hits / nullif(called + support, 0), 0) AS f1
    FROM judged
    GROUP BY run_name, class
)
SELECT run_name, line, p AS precision, r AS recall, f1, support FROM classes
UNION ALL
SELECT run_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_name
