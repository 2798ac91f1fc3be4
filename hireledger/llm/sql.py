"""DuckDB reference implementations of the named queries that can be expressed in SQL."""

URL_VERDICTS = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
),
parsed AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page ORDER BY length(r.host || r.path) DESC) = 1
"""

TRIGRAM_BACKOFF_SCORES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+') AS words
    FROM documents
),
words AS (SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
grams AS (
    SELECT document, place, word, lag(word) OVER reading AS previous, lag(word, 2) OVER reading AS earlier
    FROM words WINDOW reading AS (PARTITION BY document ORDER BY place)
),
counts AS (
    SELECT document, place,
           count(*) OVER () - count(*) OVER (PARTITION BY document) AS total,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, document) AS singles,
           count(previous) OVER (PARTITION BY word, previous)
               - count(previous) OVER (PARTITION BY word, previous, document) AS pairs,
           count(earlier) OVER (PARTITION BY word, previous, earlier)
               - count(earlier) OVER (PARTITION BY word, previous, earlier, document) AS triples
    FROM grams
),
scores AS (
    SELECT document, singles = 0 AS unknown,
           CASE WHEN triples > 0 THEN triples / lag(pairs) OVER reading
                WHEN pairs > 0 THEN pow(0.4, least(place, 3) - 2) * pairs / lag(singles) OVER reading
                WHEN singles > 0 THEN pow(0.4, least(place, 3) - 1) * singles / total
                ELSE pow(0.4, least(place, 3)) / (total + 1) END AS score
    FROM counts WINDOW reading AS (PARTITION BY document ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unknown) AS unknown_words,
       coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM texts LEFT JOIN scores USING (document)
GROUP BY document, doc_id
"""
