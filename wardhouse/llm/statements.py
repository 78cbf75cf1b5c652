"""Reference queries for tests, covering the corpus results expressible in plain DuckDB SQL."""

URL_VERDICTS_SQL = """
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT site || prefix AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    ORDER BY length(site || prefix) DESC LIMIT 1
) ON true
"""

# Token counts and baseline scores for the language model. A space serves as the end-of-text token
# because no word can contain one.
TOKEN_FREQUENCY_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ), '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), folds AS (
    -- CRC-32 of the id's digits, bit by bit.
    SELECT doc_id, xor(list_reduce(
        flatten([
            [(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')
        ]),
        lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384),
        4294967295
    ), 4294967295) % 10 = 0 AS held_out
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens JOIN folds USING (doc_id)
    WHERE NOT held_out GROUP BY token
), sizes AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens JOIN folds USING (doc_id) LEFT JOIN counts USING (token), sizes
GROUP BY ALL
"""
