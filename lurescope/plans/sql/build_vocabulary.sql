SELECT term, (row_number() OVER (ORDER BY sum(tf) DESC, term))::INTEGER AS rank, count(*) AS df,
       sum(tf)::BIGINT AS total_tf,
       ln((1 + (SELECT count(*) FROM {{usable_corpus}})) / (1 + count(*))) + 1 AS idf
FROM {{term_counts}}
GROUP BY term
HAVING count(*) >= 2
QUALIFY rank <= 50000
