WITH raw AS (
    SELECT email_id, term, (1 + ln(tf)) * idf AS value
    FROM {{term_counts}} JOIN {{build_vocabulary}} USING (term)
)
SELECT email_id, term, value / sqrt(sum(value * value) OVER (PARTITION BY email_id)) AS weight
FROM raw
