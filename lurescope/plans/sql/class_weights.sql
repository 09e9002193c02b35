SELECT email_id, label, count(*) OVER own AS class_size,
       count(*) OVER own / count(*) OVER () AS class_share,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER own) AS weight
FROM {{usable_corpus}}
WINDOW own AS (PARTITION BY label)
