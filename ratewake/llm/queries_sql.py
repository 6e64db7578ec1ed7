"""DuckDB reference SQL for the corpus queries, without indexes, fingerprints or sketches."""

URL_FILTER = """
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT row_number() OVER () AS page_row, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_row ORDER BY length(rule_host || rule_path) DESC) = 1
"""

_PLAIN_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_row, doc_id, {_PLAIN_WORDS} AS words FROM documents
), doc_runs AS (
    SELECT doc_row, start,
           list(word) OVER (PARTITION BY doc_row ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT doc_row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
), passages AS (
    SELECT item_id::VARCHAR AS item_id, words[start:start + 12] AS passage
    FROM (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark),
         unnest(generate_series(1, greatest(len(words) - 12, 1))) AS starts (start)
    WHERE len(words) > 0
), hits AS (
    SELECT doc_row, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_row, item_id, unnest(range(start, start + len(passage))) AS place
        FROM doc_runs JOIN passages ON run[1] = passage[1] AND run[:len(passage)] = passage
    )
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_row)
"""

SUBSTRING_DEDUP = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_row, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), passages AS (
    SELECT *,
           CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM (
        SELECT doc_row, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM docs
    )
    WINDOW ahead AS (PARTITION BY doc_row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS later
    FROM passages
), kept AS (
    SELECT doc_row, place, word FROM judged
    QUALIFY bool_or(later) OVER (PARTITION BY doc_row ORDER BY place ROWS 49 PRECEDING) IS NOT TRUE
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN (
    SELECT doc_row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY ALL
) USING (doc_row)
"""
