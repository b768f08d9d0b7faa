"""Reference DuckDB SQL for the two near-duplicate queries, using brute-force all-pairs comparison."""

_COMPONENTS_CTE = """
reach(id, component_id) AS (
    SELECT id, id FROM items UNION SELECT other, component_id FROM reach JOIN links USING (id)),
components AS (SELECT id, min(component_id) AS component_id FROM reach GROUP BY id)"""

DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE
worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    QUALIFY place <= greatest(n - 4, 1)),
items AS MATERIALIZED (SELECT id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
links AS MATERIALIZED (
    SELECT shared.id, other
    FROM (SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL) shared
    JOIN items a ON a.id = shared.id JOIN items b ON b.id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
{_COMPONENTS_CTE}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept FROM items JOIN components USING (id)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
directed AS MATERIALIZED (
    FROM items WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN v]) AND list_bool_or([x <> 0 FOR x IN v])),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM directed a, directed b
    WHERE a.id <> b.id AND list_cosine_similarity(a.v, b.v) >= 0.95),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id) GROUP BY id, component_id"""
