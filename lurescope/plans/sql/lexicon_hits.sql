SELECT message_id, list_name, count(*)::INTEGER AS n_hits, list(entry ORDER BY entry_id) AS phrases
FROM (SELECT DISTINCT message_id, lower(content) AS lowered FROM inbox)
JOIN {{cue_phrases}} ON contains(lowered, entry)
GROUP BY message_id, list_name
