SELECT email_id, text, label FROM {{usable_corpus}}
