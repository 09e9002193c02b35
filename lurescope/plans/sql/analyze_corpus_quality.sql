SELECT * EXCLUDE (source, lang) FROM {{corpus_grades}} WHERE source IS NULL
