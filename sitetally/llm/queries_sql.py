"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda place: words[place : place + 2])) AS ahead
    FROM pieces
), counts AS (
    SELECT lang, ahead[1 : size] AS words, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(ahead) + 1)) AS size FROM starts)
    GROUP BY ALL HAVING a >= 10
), cuts AS (
    SELECT whole.*, first_part.a AS l, rest.a AS r,
           (1000000 * whole.a::hugeint * whole.a // (first_part.a::hugeint * rest.a))::bigint AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts) AS whole
    JOIN counts AS first_part ON first_part.lang = whole.lang AND first_part.words = whole.words[1 : cut]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[cut + 1 :]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
), inner_pairs AS (
    SELECT lang, unnest([words[1 : 2], words[2 : 3]]) AS words, a FROM counts WHERE len(words) = 3
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM cuts
    WHERE NOT EXISTS (
        FROM inner_pairs AS longer
        WHERE longer.lang = cuts.lang AND longer.words = cuts.words AND 100 * longer.a >= 50 * cuts.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
