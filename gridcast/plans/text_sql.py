"""Reference SQL (DuckDB dialect) stating what the corpus jobs return."""

_SKIP = r"[\p{Cc}\x{20}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _token(c: str) -> str:
    """A character as its token: ASCII digits become <num>."""
    return f"CASE WHEN regexp_full_match({c}, '[0-9]') THEN '<num>' ELSE {c} END"



def _chars(x: str) -> str:
    return f"regexp_extract_all(regexp_replace({x}, '{_SKIP}', '', 'g'), '.')"


CHAR_VOCABULARY_SQL = f"""
WITH lines AS (SELECT unnest(string_split(coalesce(text, ''), chr(10))) AS line FROM documents),
t AS (SELECT {_chars('line')} AS cs FROM lines),
t2 AS (SELECT cs FROM t WHERE len(cs) > 0),
tok AS (
  SELECT {_token('c')} AS token FROM (SELECT unnest(cs) AS c FROM t2)
  UNION ALL SELECT '<s>' FROM t2 UNION ALL SELECT '</s>' FROM t2),
counts AS (SELECT token, count(*) AS n FROM tok GROUP BY token),
allt AS (
  SELECT coalesce(c.token, s.token) AS token, coalesce(c.n, 0) AS n, s.fixed
  FROM counts c FULL JOIN (VALUES ('<pad>', 0), ('<unk>', 1)) s(token, fixed) ON s.token = c.token)
SELECT token, CAST(row_number() OVER (ORDER BY fixed IS NULL, fixed, n DESC, token) - 1 AS INTEGER) AS id,
       CAST(n AS BIGINT) AS n
FROM allt
"""

_VOCAB = f"(SELECT token, id FROM ({CHAR_VOCABULARY_SQL}) WHERE id < 5000)"


def _encoded(rows_sql: str, key: str) -> str:
    """ids per row of rows_sql (key columns plus a text column), in character order."""
    return f"""
WITH d AS (SELECT {key}, {_chars("coalesce(text, '')")} AS cs FROM ({rows_sql})),
u AS (SELECT {key}, unnest(cs) AS c, generate_subscripts(cs, 1) AS i FROM d),
j AS (SELECT u.*, coalesce(v.id, 1) AS id FROM u LEFT JOIN {_VOCAB} v ON v.token = {_token('u.c')}),
g AS (SELECT {key}, list(id ORDER BY i) AS ids FROM j GROUP BY {key})
SELECT d.{key.replace(', ', ', d.')}, coalesce(g.ids, CAST([] AS INTEGER[])) AS ids
FROM d LEFT JOIN g USING ({key})
"""


ENCODE_TEXT_SQL = f"""
SELECT doc_id, ids, CAST(len(list_filter(ids, lambda x: x = 1)) AS INTEGER) AS n_unk
FROM ({_encoded("SELECT doc_id, text FROM documents", "doc_id")})
"""

_SENTENCES = """
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY pos) - 1 AS INTEGER) AS sentence, s AS text
FROM (
  SELECT doc_id, unnest(p) AS s, generate_subscripts(p, 1) AS pos
  FROM (SELECT doc_id, regexp_split_to_array(
          regexp_replace(coalesce(text, ''), '([。！？!?])', '\\1' || chr(1), 'g'), '[' || chr(1) || chr(10) || ']') AS p
        FROM documents))
WHERE length(trim(s)) >= 3
"""

SENTENCE_CHUNKS_SQL = f"""
WITH e AS ({_encoded(_SENTENCES, "doc_id, sentence")}),
w AS (
  SELECT doc_id, sentence,
         [coalesce((SELECT id FROM {_VOCAB} WHERE token = '<s>'), 1)] || ids
         || [coalesce((SELECT id FROM {_VOCAB} WHERE token = '</s>'), 1)] AS w
  FROM e),
c AS (
  SELECT doc_id, sentence, CAST(k AS INTEGER) AS chunk, list_slice(w, k * 30 + 1, k * 30 + 30) AS ids
  FROM w, range(0, CAST(floor((len(w) - 1) / 30) AS BIGINT) + 1) t(k))
SELECT doc_id, sentence, chunk, ids,
       list_transform(list_slice(ids, 2, len(ids) - 1), lambda x: CASE WHEN x >= 3000 THEN 1 ELSE x END) AS labels
FROM c WHERE len(ids) >= 6
"""


def _pad(x: str) -> str:
    return f"({x} || list_transform(range(greatest(0, 28 - len({x}))), lambda i: 0))"


CONTEXT_PAIRS_SQL = f"""
SELECT doc_id, sentence, chunk,
       {_pad('list_slice(ids, 1, len(ids) - 2)')} AS "left",
       {_pad('list_slice(ids, 3, len(ids))')} AS "right",
       {_pad('labels')} AS label,
       CAST(len(ids) - 2 AS INTEGER) AS length
FROM ({SENTENCE_CHUNKS_SQL})
"""

CONTEXT_TOP_K_SQL = f"""
WITH t AS (
  SELECT ids[i - 1] AS prev, ids[i] AS token, ids[i + 1] AS next
  FROM (SELECT ids, unnest(range(2, len(ids))) AS i FROM ({SENTENCE_CHUNKS_SQL}) WHERE len(ids) >= 3)),
c AS (SELECT prev, next, token, count(*) AS n FROM t GROUP BY ALL)
SELECT * FROM (
  SELECT prev, next, token, n,
         CAST(row_number() OVER (PARTITION BY prev, next ORDER BY n DESC, token) AS INTEGER) AS rank
  FROM c)
WHERE rank <= 50
"""

SPAN_CONTEXT_SQL = """
WITH s AS (
  SELECT doc_id, text, length(text) AS n,
         CAST(((doc_id % (length(text) - 10)) + (length(text) - 10)) % (length(text) - 10) AS INTEGER) AS start
  FROM documents WHERE length(text) >= 20),
w AS (SELECT *, start + 4 AS "end", greatest(0, start - 15) AS cs, least(n, start + 4 + 15) AS ce FROM s)
SELECT doc_id, start, "end", CAST(cs AS INTEGER) AS ctx_start, CAST(ce AS INTEGER) AS ctx_end,
       substring(text, cs + 1, ce - cs) AS context
FROM w
"""
