"""Reference implementations of selected corpus queries in DuckDB SQL, used as test oracles."""

PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), owned AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM owned
"""

CONTAINED_ITEMS_SQL = r"""
WITH items AS (
    SELECT *, least(len(words), 5) AS width
    FROM (SELECT DISTINCT item_id, text,
                 regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pM\pN]+') AS words
          FROM benchmark)
    WHERE len(words) > 0
), item_shingles AS (
    SELECT item_id, text, len(shingles) AS n_shingles, unnest(shingles) AS shingle
    FROM (SELECT item_id, text,
                 list_distinct([array_to_string(words[i : i + width - 1], ' ')
                                FOR i IN range(1, len(words) - width + 2)]) AS shingles
          FROM items)
), texts AS (
    SELECT doc_id, row_number() OVER () AS row_no,
           regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pM\pN]+') AS words
    FROM documents
), text_shingles AS (
    SELECT doc_id, row_no,
           unnest(list_distinct([array_to_string(words[i : i + width - 1], ' ')
                                 FOR i IN range(1, len(words) - width + 2)])) AS shingle
    FROM texts JOIN (SELECT DISTINCT width FROM items) ON len(words) >= width
)
SELECT doc_id, item_id, count(*) / n_shingles AS containment
FROM text_shingles JOIN item_shingles USING (shingle)
GROUP BY doc_id, row_no, item_id, text, n_shingles
HAVING containment >= 0.8::DOUBLE
"""

VECTOR_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98::DOUBLE
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""
