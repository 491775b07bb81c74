"""Reference SQL (DuckDB dialect) for the dialogue jobs, over tables registered under their names."""

from itertools import combinations

_COLUMNS = ["signature", "file_name", "formID", "editorID", "text_content", "content_source", "name", "topic",
            "quest", "topLevelPath", "additional_content", "speaker"]
# Unicode white space (Python's str.isspace), spelled out because RE2's \s is ASCII-only.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_INNER = r"\[[^\[\]{}<>]*\]|\{[^\[\]{}<>]*\}|<[^\[\]{}<>]*>"

SCHEMA_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, 'string' AS data_type, count(*) AS row_count, "
    f"count({c}) AS non_null FROM dialogue_lines" for i, c in enumerate(_COLUMNS)
)

NULL_BY_SIGNATURE = """
SELECT signature, count(*) AS line_count, count(speaker) AS speaker_non_null,
       avg(CASE WHEN speaker IS NULL THEN 1.0 ELSE 0.0 END) AS speaker_null_fraction,
       count(DISTINCT topic) AS distinct_topics
FROM dialogue_lines GROUP BY signature
"""

NULL_CORRELATION = "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{a}' AS column_a, '{b}' AS column_b,
  CASE WHEN var_pop(CAST({a} IS NULL AS INTEGER)) > 0 AND var_pop(CAST({b} IS NULL AS INTEGER)) > 0
       THEN corr(CAST({a} IS NULL AS INTEGER), CAST({b} IS NULL AS INTEGER)) END AS correlation
FROM dialogue_lines) WHERE abs(correlation) > 0.5""" for a, b in combinations(_COLUMNS, 2)
)

LENGTH_BY_SIGNATURE = f"""
WITH v AS (
  SELECT signature, length(coalesce(text_content, '')) AS chars,
         len(regexp_extract_all(coalesce(text_content, ''), '[^{_WS[1:-1]}]+')) AS words
  FROM dialogue_lines
)
SELECT signature, count(*) AS lines, avg(chars) AS mean_chars, quantile_cont(chars, 0.5) AS median_chars,
       min(chars) AS min_chars, max(chars) AS max_chars, stddev_samp(chars) AS std_chars,
       avg(words) AS mean_words, CAST(sum(words) AS BIGINT) AS total_words
FROM v GROUP BY signature
"""

TEXT_HYGIENE = f"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE regexp_matches(text_content, '[\\x{{00}}-\\x{{1F}}\\x{{7F}}-\\x{{9F}}]')) AS control_rows,
  count(*) FILTER (WHERE regexp_matches(text_content, '^{_WS}')) AS leading_space_rows
FROM dialogue_lines
"""

BRACKET_CENSUS = """
WITH t AS (SELECT text_content AS t FROM dialogue_lines WHERE text_content IS NOT NULL),
c AS (
  SELECT len(regexp_extract_all(t, '\\[[^\\]]*\\]')) AS sq, len(regexp_extract_all(t, '\\{[^}]*\\}')) AS cu,
         len(regexp_extract_all(t, '<[^>]*>')) AS an, len(regexp_extract_all(t, '[\\[{<][^\\]}>]*[\\]}>]')) AS an2
  FROM t
)
SELECT 'square' AS kind, count(*) FILTER (WHERE sq > 0) AS rows, CAST(sum(sq) AS BIGINT) AS occurrences FROM c
UNION ALL SELECT 'curly', count(*) FILTER (WHERE cu > 0), CAST(sum(cu) AS BIGINT) FROM c
UNION ALL SELECT 'angle', count(*) FILTER (WHERE an > 0), CAST(sum(an) AS BIGINT) FROM c
UNION ALL SELECT 'any', count(*) FILTER (WHERE an2 > 0), CAST(sum(an2) AS BIGINT) FROM c
"""

_CLEANED = f"""
SELECT *,
  lower(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(t0, '{_INNER}', ' ', 'g'),
      '[\\x{{00}}-\\x{{08}}\\x{{0B}}\\x{{0C}}\\x{{0E}}-\\x{{1F}}\\x{{7F}}-\\x{{9F}}]', '', 'g'),
      '["“”]', '', 'g'), '{_WS}+', ' ', 'g'))) AS clean_text,
  array_to_string(regexp_extract_all(t0, '{_INNER}'), ' ') AS paratext
FROM (SELECT *, replace(nfc_normalize(coalesce(text_content, '')), '�', '') AS t0 FROM dialogue_lines)
"""

CLEAN_TEXT = f"SELECT formID, signature, clean_text, paratext FROM ({_CLEANED})"

CLEAN_EXPORT = f"""
SELECT {', '.join(_COLUMNS)}, clean_text, paratext, CAST(length(clean_text) AS INTEGER) AS chars,
  CAST(CASE WHEN clean_text = '' THEN 0 ELSE len(string_split(clean_text, ' ')) END AS INTEGER) AS words
FROM ({_CLEANED})
"""

SENTENCE_STATS = f"""
WITH c AS ({CLEAN_TEXT}),
s AS (
  SELECT formID, CASE WHEN clean_text = '' THEN 0 ELSE len(string_split(clean_text, ' ')) END AS words,
    CASE WHEN clean_text = '' THEN 0 ELSE
      len(list_filter(regexp_split_to_array(clean_text, '[.!?]+'), lambda x: regexp_matches(x, '[\\pL\\pN]'))) END AS sentences
  FROM c
)
SELECT formID, CAST(sentences AS INTEGER) AS sentences, CAST(words AS INTEGER) AS words,
  CASE WHEN sentences = 0 THEN words ELSE words / sentences END AS words_per_sentence FROM s
"""

_TOKENS = f"""
SELECT unnest(string_split(clean_text, ' ')) AS token FROM ({CLEAN_TEXT}) WHERE clean_text <> ''
"""

VOCABULARY_STATS = f"""
WITH c AS (SELECT token, count(*) AS f FROM ({_TOKENS}) GROUP BY token)
SELECT CAST(coalesce(sum(f), 0) AS BIGINT) AS tokens, count(*) AS types, count(*) / nullif(sum(f), 0) AS ttr,
       count(*) FILTER (WHERE f = 1) AS hapax, count(*) FILTER (WHERE f = 1) / nullif(count(*), 0) AS hapax_share
FROM c
"""

ZIPF_RANKS = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS rank, token, count(*) AS frequency
FROM ({_TOKENS}) GROUP BY token ORDER BY frequency DESC, token LIMIT 50
"""

TOP_MIX = """
WITH d AS (SELECT * FROM dialogue_lines WHERE speaker IS NOT NULL),
sp AS (
  SELECT speaker, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, speaker) AS speaker_rank
  FROM d GROUP BY speaker
),
top AS (SELECT * FROM sp WHERE speaker_rank <= 10),
t AS (
  SELECT d.speaker, topic, count(*) AS rows,
         row_number() OVER (PARTITION BY d.speaker ORDER BY count(*) DESC, topic) AS topic_rank
  FROM d JOIN top USING (speaker) WHERE topic IS NOT NULL GROUP BY d.speaker, topic
)
SELECT t.speaker, CAST(top.speaker_rank AS INTEGER) AS speaker_rank, topic, CAST(topic_rank AS INTEGER) AS topic_rank,
       rows, rows / top.total AS share
FROM t JOIN top USING (speaker) WHERE topic_rank <= 5
"""

SPEAKER_VOCABULARY = f"""
WITH c AS (SELECT speaker, clean_text FROM ({_CLEANED}) WHERE speaker IS NOT NULL),
t AS (SELECT speaker, unnest(string_split(clean_text, ' ')) AS token FROM c WHERE clean_text <> '')
SELECT s.speaker, coalesce(count(t.token), 0) AS tokens, count(DISTINCT t.token) AS types,
       count(DISTINCT t.token) / nullif(count(t.token), 0) AS ttr
FROM (SELECT DISTINCT speaker FROM c) s LEFT JOIN t USING (speaker) GROUP BY s.speaker
"""

SPEAKER_KEYWORDS = f"""
WITH t AS (
  SELECT speaker, unnest(string_split(clean_text, ' ')) AS token FROM ({_CLEANED})
  WHERE speaker IS NOT NULL AND trim(speaker) <> '' AND clean_text <> ''
), u AS (
  SELECT speaker, token, count(*) AS a, sum(count(*)) OVER (PARTITION BY token) - count(*) AS b,
    sum(count(*)) OVER (PARTITION BY speaker) AS c, sum(count(*)) OVER () - sum(count(*)) OVER (PARTITION BY speaker) AS d
  FROM t GROUP BY speaker, token
), k AS (
  SELECT *, 2 * (a * ln(a * (c + d) / (c * (a + b))) + CASE WHEN b > 0 THEN b * ln(b * (c + d) / (d * (a + b))) ELSE 0 END) AS keyness
  FROM u WHERE d > 0 AND a / c > b / d
)
SELECT speaker, CAST(row_number() OVER (PARTITION BY speaker ORDER BY round(keyness, 9) DESC, token) AS INTEGER) AS rank,
  token, a AS uses, CAST(b AS BIGINT) AS other_uses, keyness
FROM k QUALIFY rank <= 10
"""
