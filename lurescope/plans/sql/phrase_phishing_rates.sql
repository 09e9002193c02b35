SELECT list_name, entry, count(*) FILTER (label = 1) AS n_phish,
       count(*) FILTER (label = 0) AS n_legit, avg(label) AS phishing_rate
FROM (SELECT DISTINCT list_name, entry FROM {{cue_phrases}})
LEFT JOIN (SELECT lower(text) AS lowered, label FROM corpus) ON contains(lowered, entry)
GROUP BY list_name, entry
