WITH errors AS (
    SELECT run_name, ['false_positive', 'false_negative'][label + 1] AS kind,
           (row_number() OVER surest)::INTEGER AS rank, email_id, score
    FROM {{scored_rows}}
    WHERE (score >= 0.35)::INTEGER <> label
    WINDOW surest AS (PARTITION BY run_name, label ORDER BY score * (2 * label - 1), email_id)
    QUALIFY rank <= 20
)
SELECT errors.*, substring(text, 1, 60) AS preview FROM errors LEFT JOIN corpus USING (email_id)
