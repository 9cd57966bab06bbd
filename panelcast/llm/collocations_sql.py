"""DuckDB SQL reference implementation of the collocation job, using a brute-force count of every phrase."""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, size,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, range(1, 4) sizes(size)
), counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS f FROM occurrences GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang
), cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, k,
        array_to_string(string_split(phrase, ' ')[1 : k], ' ') AS first_part,
        array_to_string(string_split(phrase, ' ')[k + 1 : size], ' ') AS rest
    FROM counts, range(1, 3) places(k)
    WHERE f >= 10 AND k < size
), containers AS (
    SELECT lang, unnest([first_part, rest]) AS phrase, a FROM cuts
), weakest AS (
    SELECT c.lang, c.phrase, c.a, one.f AS l, other.f AS r,
        (1000000::HUGEINT * c.a * c.a // (one.f::HUGEINT * other.f))::BIGINT AS score
    FROM cuts c
    JOIN counts one ON one.lang = c.lang AND one.phrase = c.first_part
    JOIN counts other ON other.lang = c.lang AND other.phrase = c.rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, c.k) = 1
)
SELECT w.lang, row_number() OVER (PARTITION BY w.lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest w JOIN totals USING (lang)
WHERE NOT EXISTS (FROM containers o WHERE o.lang = w.lang AND o.phrase = w.phrase AND 100 * o.a >= 50 * w.a)
QUALIFY rank <= 2000
"""
