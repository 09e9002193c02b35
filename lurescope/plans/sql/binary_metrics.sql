SELECT run_name, tn + fp + fn + tp AS n, tn, fp, fn, tp, (tn + tp) / n AS accuracy, precision,
       recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM {{threshold_sweep}}
WHERE threshold_pct = 35
