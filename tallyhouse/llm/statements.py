"""DuckDB reference SQL for the deterministic parts of the corpus query results."""

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = _LOWERED.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"

EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.steps, v.steps)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""

URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id,
           {_LOWERED.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append({_WORDS}, '')) AS token FROM documents
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE doc_id IN (FROM training_ids) GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       sum(log10((coalesce(n, 0) + 1e-1) / (train_tokens + 1e-1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
"""

LICENSE_PHRASES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
), ahead AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                    lead(word, 3) OVER w, '') AS phrase
    FROM words
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place,
           CASE WHEN phrase = 'under the mit license ' THEN 'mit'
                WHEN phrase = 'apache license version 2 ' THEN 'apache-2'
                WHEN starts_with(phrase, 'cc by nc ') THEN 'cc-by-nc' END AS label
    FROM ahead
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""
