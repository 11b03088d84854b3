"""DuckDB equivalents of the queries in `deadhead.llm.queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256({_LOWERCASE_TEXT_SQL}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_LOWERCASE_TEXT_SQL})"""

TOP_PHRASES = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS first FROM pieces),
counts AS MATERIALIZED (
    SELECT lang, words[first : first + size - 1] AS words, count(*) AS a
    FROM places JOIN range(1, 4) sizes(size) ON first + size - 1 <= len(words) GROUP BY ALL
),
candidates AS MATERIALIZED (FROM counts WHERE len(words) >= 2 AND a >= 10),
parts AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a AS around FROM candidates WHERE len(words) = 3),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (FROM parts p WHERE p.lang = c.lang AND p.words = c.words AND 100 * around >= 50 * a)
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, x.a AS l, y.a AS r,
        (1000000::HUGEINT * c.a * c.a // (x.a::HUGEINT * y.a))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[1:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000"""
