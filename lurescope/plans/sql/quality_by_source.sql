SELECT source, lang, total, n_phish, avg_len, n_dup, n_empty, solidity, verdict
FROM {{corpus_grades}}
WHERE source IS NOT NULL
