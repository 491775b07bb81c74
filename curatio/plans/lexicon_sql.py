"""Reference SQL (DuckDB dialect) for the lexicon jobs, over tables registered under their names.

Jobs whose rules need Unicode-aware edit distances or look-around patterns (DuckDB's
``levenshtein`` counts bytes and its regex engine has no look-ahead) are checked in the tests
against plain Python implementations instead.
"""

from curatio.plans.lexicon import FRENCH_STOP_WORDS

_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_TEXT = ["word", "gender", "base_form", "phonological_transcription", "definitions"]
_ALL = ["word", "gender", "base_form", "phonological_transcription", "frequency_index", "definitions"]


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _senses(expr: str) -> str:
    return (f"len(list_filter(list_transform(string_split(coalesce({expr}, ''), '|'), lambda p: {_trim('p')}), "
            f"lambda p: p <> ''))")


_FINITE = "CASE WHEN isnan(frequency_index) OR isinf(frequency_index) THEN NULL ELSE frequency_index END"
_BUCKET = f"CASE WHEN {_senses('definitions')} >= 3 THEN '3+' ELSE CAST({_senses('definitions')} AS VARCHAR) END"

SENTINELS = "SELECT " + ", ".join(
    f"CASE WHEN {_trim(c)} IN ('', '-') THEN NULL ELSE {_trim(c)} END AS {c}" if c != "frequency_index"
    else f"{_FINITE} AS frequency_index" for c in _ALL
) + " FROM lexicon_entries"

DUPLICATE_COUNTS = f"""
WITH r AS (SELECT count(*) AS n FROM lexicon_entries GROUP BY {', '.join(_ALL)}),
w AS (SELECT count(*) AS n FROM lexicon_entries GROUP BY word)
SELECT 'row' AS subset, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_repeats FROM r
UNION ALL
SELECT 'word', CAST(coalesce(sum(n - 1), 0) AS BIGINT), CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM w
"""

DUPLICATE_GROUPS = """
SELECT word, count(*) AS occurrences FROM lexicon_entries WHERE word IS NOT NULL GROUP BY word HAVING count(*) > 1
"""

TEXT_DESCRIBE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM lexicon_entries) AS count,
  (SELECT count(DISTINCT {c}) FROM lexicon_entries) AS unique,
  (SELECT {c} FROM lexicon_entries WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
  (SELECT count(*) FROM lexicon_entries WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for c in _TEXT
)

_PRESENT = {c: f"({c} IS NOT NULL AND {_trim(c)} <> '')" for c in _TEXT}
_PRESENT["frequency_index"] = "(frequency_index IS NOT NULL AND NOT isnan(frequency_index))"

QUALITY_COVERAGE = f"""
WITH a AS (
  SELECT
    CAST(count(*) FILTER (WHERE NOT {_PRESENT['word']} OR word IS NULL) AS DOUBLE) AS empty_words,
    CAST(count(*) - count(DISTINCT word) AS DOUBLE) AS repeated_words,
    CAST(count(*) FILTER (WHERE base_form IS NOT NULL AND base_form <> '' AND lower(base_form) <> lower(word)) AS DOUBLE) AS lemma_mismatch,
    CAST(count(*) FILTER (WHERE regexp_matches(word, '[^\\pL\\-'' ]')) AS DOUBLE) AS non_alphabetic,
    {', '.join(f"100.0 * count(*) FILTER (WHERE {_PRESENT[c]}) / count(*) AS pct_present_{c}" for c in _ALL)},
    100.0 * count(*) FILTER (WHERE gender IN ('m', 'f')) / count(*) AS pct_valid_gender,
    100.0 * count(*) FILTER (WHERE {_PRESENT['word']} AND gender IN ('m', 'f') AND frequency_index BETWEEN 0 AND 1
                             AND NOT isnan(frequency_index) AND {_PRESENT['definitions']}) / count(*) AS pct_all_rules
  FROM lexicon_entries
)
UNPIVOT a ON COLUMNS(*) INTO NAME metric VALUE value
"""

VARIANTS_PER_LEMMA = """
WITH d AS (SELECT * FROM lexicon_entries WHERE base_form IS NOT NULL AND base_form <> '' AND word IS NOT NULL),
v AS (SELECT base_form, count(DISTINCT word) AS variants FROM d GROUP BY 1)
SELECT variants, count(*) AS lemma_count,
  (SELECT avg(CASE WHEN word <> base_form THEN 1.0 ELSE 0.0 END) FROM d) AS differ_share
FROM v GROUP BY variants
"""

GENDER_SENSE_CROSSTAB = f"""
WITH c AS (SELECT gender, {_BUCKET} AS sense_bucket, count(*) AS n FROM lexicon_entries WHERE gender IS NOT NULL GROUP BY 1, 2)
SELECT gender, sense_bucket, n, n / sum(n) OVER (PARTITION BY gender) AS row_share FROM c
"""

FREQUENCY_BINS = f"""
WITH v AS (SELECT {_FINITE} AS v FROM lexicon_entries WHERE {_FINITE} IS NOT NULL),
r AS (SELECT min(v) AS lo, (max(v) - min(v)) / 10 AS w, count(*) AS n FROM v),
k AS (SELECT v, lo, w, CASE WHEN w = 0 THEN 1 ELSE CAST(ceil((v - lo) / w) AS INTEGER) END AS g FROM v, r),
c AS (
  SELECT CASE WHEN w = 0 THEN 1 ELSE least(greatest(
    CASE WHEN v <= lo + (g - 1) * w THEN g - 1 WHEN v > lo + g * w THEN g + 1 ELSE g END, 1), 10) END AS bin,
  count(*) AS count FROM k GROUP BY 1
)
SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper, coalesce(c.count, 0) AS count,
       100.0 * coalesce(c.count, 0) / n AS percentage
FROM r, range(1, 11) t(i) LEFT JOIN c ON c.bin = t.i WHERE n > 0
"""

LENGTH_QUARTILE_BINS = """
WITH l AS (SELECT length(word) AS x FROM lexicon_entries WHERE word IS NOT NULL),
q AS (SELECT list_sort(list_distinct(quantile_cont(x, [0, 0.25, 0.5, 0.75, 1]))) AS e FROM l),
b AS (SELECT unnest(range(1, greatest(len(e), 2))) AS bin, e FROM q),
edges AS (
  SELECT bin, e[bin] AS lower, CASE WHEN len(e) = 1 THEN e[1] ELSE e[bin + 1] END AS upper, len(e) AS m FROM b
)
SELECT CAST(bin AS INTEGER) AS bin, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper,
  (SELECT count(*) FROM l WHERE x >= lower AND (x < upper OR (bin = greatest(m - 1, 1) AND x <= upper))) AS count
FROM edges
"""

MULTI_FEATURE_OUTLIERS = f"""
WITH f AS (
  SELECT word, CAST(coalesce(length(word), 0) AS INTEGER) AS word_length, CAST({_senses('definitions')} AS INTEGER) AS senses,
         coalesce(frequency_index, 0.0) AS frequency_index, CAST(coalesce(length(definitions), 0) AS INTEGER) AS definition_chars
  FROM lexicon_entries
), m AS (
  SELECT avg(word_length) AS m1, coalesce(nullif(stddev_samp(word_length), 0), 1) AS s1,
         avg(senses) AS m2, coalesce(nullif(stddev_samp(senses), 0), 1) AS s2,
         avg(frequency_index) AS m3, coalesce(nullif(stddev_samp(frequency_index), 0), 1) AS s3,
         avg(definition_chars) AS m4, coalesce(nullif(stddev_samp(definition_chars), 0), 1) AS s4
  FROM f
)
SELECT word, word_length, senses, frequency_index, definition_chars,
  sqrt(power((word_length - m1) / s1, 2) + power((senses - m2) / s2, 2) + power((frequency_index - m3) / s3, 2)
       + power((definition_chars - m4) / s4, 2)) AS score
FROM f, m
"""

_FEATURES = {
    "word_length": "CAST(length(word) AS DOUBLE)",
    "senses": f"CASE WHEN definitions IS NOT NULL THEN CAST({_senses('definitions')} AS DOUBLE) END",
    "frequency_index": _FINITE,
    "definition_chars": "CAST(length(definitions) AS DOUBLE)",
}

FEATURE_CORRELATION = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END AS correlation
FROM (SELECT {ea} AS x, {eb} AS y FROM lexicon_entries) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for a, ea in _FEATURES.items() for b, eb in _FEATURES.items()
)

FLOW_EDGES = f"""
WITH d AS (
  SELECT coalesce(gender, 'UNKNOWN') AS g, coalesce(lower(left(word, 1)), 'UNKNOWN') AS i, {_BUCKET} AS b
  FROM lexicon_entries
), links AS (
  SELECT g AS source, i AS target, count(*) AS value FROM d GROUP BY 1, 2
  UNION ALL SELECT i, b, count(*) FROM d GROUP BY 1, 2
), labels AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS id
  FROM (SELECT g AS label FROM d UNION SELECT i FROM d UNION SELECT b FROM d)
)
SELECT source, target, CAST(sum(value) AS BIGINT) AS value, s.id AS source_id, t.id AS target_id
FROM links JOIN labels s ON s.label = source JOIN labels t ON t.label = target
GROUP BY source, target, s.id, t.id
"""

WORD_SHAPE = """
SELECT word, CAST(length(word) AS INTEGER) AS length,
  replace(word, '-', '') <> '' AND regexp_matches(replace(word, '-', ''), '^\\pL+$') AS is_alpha,
  lower(left(word, 1)) AS initial
FROM lexicon_entries WHERE word IS NOT NULL
"""

SPLIT_SENSES = f"""
WITH s AS (
  SELECT word, list_filter(list_transform(string_split(coalesce(definitions, ''), '|'), lambda p: {_trim('p')}),
                           lambda p: p <> '') AS parts
  FROM lexicon_entries
)
SELECT word, CAST(len(parts) AS INTEGER) AS sense_count, CAST(i AS INTEGER) AS sense_no, parts[i] AS sense
FROM s, range(1, 100) t(i) WHERE i <= len(parts)
"""

AFFIX_COUNTS = """
WITH w AS (SELECT lower(word) AS w FROM lexicon_entries WHERE word IS NOT NULL),
l AS (SELECT w, i FROM w, range(1, 5) t(i) WHERE i <= length(w))
SELECT 'prefix' AS side, CAST(i AS INTEGER) AS length, left(w, i) AS affix, count(*) AS count FROM l GROUP BY 1, 2, 3
UNION ALL
SELECT 'suffix', CAST(i AS INTEGER), right(w, i), count(*) FROM l GROUP BY 1, 2, 3
"""

CHAR_FREQUENCY = """
WITH c AS (SELECT unnest(string_split(word, '')) AS character FROM lexicon_entries WHERE word IS NOT NULL AND word <> '')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, character) AS INTEGER) AS rank, character, count(*) AS count
FROM c GROUP BY character ORDER BY count DESC, character LIMIT 50
"""

CHAR_NGRAMS = """
WITH w AS (SELECT lower(word) AS w FROM lexicon_entries WHERE word IS NOT NULL),
g AS (
  SELECT substring(w, s, n) AS ngram FROM w, range(2, 6) a(n), range(1, 25) b(s) WHERE s + n - 1 <= length(w)
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ngram) AS INTEGER) AS rank, ngram, count(*) AS count
FROM g WHERE regexp_matches(ngram, '^[A-Za-z0-9\\x{C0}-\\x{D6}\\x{D8}-\\x{F6}\\x{F8}-\\x{FF}\\-]+$')
GROUP BY ngram ORDER BY count DESC, ngram LIMIT 100
"""

TOP_SUFFIXES_BY_GENDER = """
WITH s AS (
  SELECT gender, k, right(lower(word), k) AS suffix, count(*) AS count
  FROM lexicon_entries, (VALUES (2), (3), (4)) t(k)
  WHERE gender IN ('m', 'f') AND word IS NOT NULL GROUP BY 1, 2, 3
), r AS (SELECT *, row_number() OVER (PARTITION BY gender, k ORDER BY count DESC, suffix) AS rank FROM s)
SELECT gender, CAST(k AS INTEGER) AS k, CAST(rank AS INTEGER) AS rank, suffix, count,
  round_even(100.0 * count / sum(count) OVER (PARTITION BY gender, k), 2) AS pct
FROM r WHERE rank <= 10
"""

PROVENANCE_SCORE = """
SELECT word,
  CAST(CAST(phonological_transcription IS NOT NULL AND phonological_transcription <> '' AS INTEGER)
  + CAST(base_form IS NOT NULL AND base_form <> '' AS INTEGER)
  + CAST(coalesce(gender IN ('m', 'f'), false) AS INTEGER)
  + CAST(frequency_index IS NOT NULL AND NOT isnan(frequency_index) AS INTEGER)
  - CASE WHEN coalesce(regexp_matches(word, '[^\\pL\\pN_ \\-]'), false) THEN 0.5 ELSE 0.0 END AS DOUBLE) AS score
FROM lexicon_entries
"""

SUFFIX_SEARCH = """
WITH m AS (SELECT word, definitions FROM lexicon_entries WHERE word IS NOT NULL AND suffix(word, 'ette'))
SELECT CAST(row_number() OVER (ORDER BY word ASC NULLS LAST, definitions ASC NULLS LAST) AS INTEGER) AS position,
       word, definitions, (SELECT count(*) FROM m) AS matches
FROM m ORDER BY word ASC NULLS LAST, definitions ASC NULLS LAST LIMIT 500
"""

LEXICAL_DIVERSITY = """
WITH t AS (SELECT word, definitions, regexp_extract_all(lower(coalesce(definitions, '')), '\\pL+') AS t FROM lexicon_entries)
SELECT word, CAST(coalesce(length(definitions), 0) AS INTEGER) AS def_chars, CAST(len(t) AS INTEGER) AS def_tokens,
       len(list_distinct(t)) / greatest(1, len(t)) AS diversity
FROM t
"""

_NGRAM_ROWS = """
WITH t AS (SELECT word, regexp_extract_all(lower(coalesce(definitions, '')), '[\\pL\\pN_]+') AS t FROM lexicon_entries),
g AS (
  SELECT word, n, CASE WHEN len(t) >= n THEN list_transform(range(1, len(t) - n + 2), lambda i: array_to_string(t[i:i + n - 1], ' '))
                       ELSE [] END AS grams
  FROM t, (VALUES (2), (3), (4)) v(n)
)
"""

NGRAM_TOTALS = _NGRAM_ROWS + """
SELECT CAST(n AS INTEGER) AS n, CAST(sum(len(grams)) AS BIGINT) AS total,
  (SELECT count(DISTINCT x) FROM (SELECT unnest(grams) AS x FROM g g2 WHERE g2.n = g.n)) AS unique,
  avg(len(grams)) AS mean_per_row, quantile_cont(len(grams), 0.5) AS median_per_row
FROM g GROUP BY n
"""

TOP_NGRAMS = _NGRAM_ROWS + """,
occ AS (SELECT n, unnest(grams) AS ngram FROM g),
cnt AS (SELECT n, ngram, count(*) AS count FROM occ GROUP BY 1, 2),
tot AS (SELECT n, sum(len(grams)) AS total FROM g GROUP BY n),
ent AS (SELECT n, ngram, count(*) AS entries FROM (SELECT n, word, unnest(list_distinct(grams)) AS ngram FROM g) GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY n ORDER BY count DESC, ngram) AS rank FROM cnt QUALIFY rank <= 10),
ex AS (
  SELECT n, ngram, list_sort(list(word))[1:2] AS examples FROM (
    SELECT DISTINCT g.n, x.ngram, g.word FROM g, (SELECT unnest(g.grams) AS ngram) x
    WHERE g.word IS NOT NULL
  ) WHERE (n, ngram) IN (SELECT n, ngram FROM best) GROUP BY 1, 2
)
SELECT CAST(best.n AS INTEGER) AS n, CAST(rank AS INTEGER) AS rank, best.ngram, count, entries, count / total AS rel_freq,
       coalesce(examples, []) AS examples
FROM best JOIN ent USING (n, ngram) JOIN tot USING (n) LEFT JOIN ex USING (n, ngram)
"""

LEMMA_FREQUENCIES = f"""
WITH forms AS (
  SELECT lower(word) AS form, min(lower(base_form)) AS lemma FROM lexicon_entries
  WHERE word IS NOT NULL AND base_form IS NOT NULL AND base_form <> '' GROUP BY 1
), t AS (
  SELECT unnest(regexp_extract_all(lower(coalesce(definitions, '')), '\\pL+')) AS form FROM lexicon_entries
)
SELECT coalesce(lemma, t.form) AS lemma, count(*) AS count
FROM t LEFT JOIN forms USING (form)
WHERE length(t.form) >= 2 AND t.form NOT IN ({', '.join("'" + w.replace("'", "''") + "'" for w in FRENCH_STOP_WORDS)})
GROUP BY 1
"""

FREQUENCY_QUINTILES = """
WITH f AS (SELECT coalesce(gender, 'UNKNOWN') AS gender, CASE WHEN isfinite(frequency_index) THEN frequency_index END AS v FROM lexicon_entries),
a AS (SELECT gender, coalesce(v, (SELECT min(v) - 1 FROM f)) AS v FROM f),
o AS (SELECT list(v ORDER BY v) AS vs, count(v) AS n FROM a),
c AS (
  SELECT DISTINCT vs[k * (n - 1) // 5 + 1]
    + (vs[least(k * (n - 1) // 5 + 2, n)] - vs[k * (n - 1) // 5 + 1]) * (k * (n - 1) % 5) / 5.0::DOUBLE AS edge
  FROM o, range(6) r(k) WHERE n > 0
), b AS (
  SELECT row_number() OVER (ORDER BY edge) AS quintile, edge AS lower, lead(edge) OVER (ORDER BY edge) AS upper FROM c
  QUALIFY upper IS NOT NULL OR count(*) OVER () = 1
)
SELECT quintile, gender, lower, coalesce(upper, lower), count(*) AS entries, count(*) / sum(count(*)) OVER (PARTITION BY gender)
FROM a JOIN b ON v <= coalesce(upper, lower) AND (v > lower OR quintile = 1) GROUP BY 1, 2, 3, 4
"""

RAREST_WORDS = """
WITH f AS (SELECT * FROM lexicon_entries WHERE isfinite(frequency_index)),
o AS (SELECT list(frequency_index ORDER BY frequency_index) AS vs, count(*) AS n FROM f),
c AS (
  SELECT vs[(n - 1) // 10 + 1] + (vs[least((n - 1) // 10 + 2, n)] - vs[(n - 1) // 10 + 1]) * ((n - 1) % 10) / 10.0::DOUBLE AS cutoff
  FROM o WHERE n > 0
)
SELECT word, gender, frequency_index, definitions, cutoff FROM f, c WHERE frequency_index <= cutoff
"""

SENSE_DENSITY_BY_RARITY = f"""
WITH s AS (
  SELECT frequency_index AS f, len(list_filter(list_transform(string_split(coalesce(definitions, ''), '|'), lambda p: {_trim('p')}), lambda p: p <> '')) AS v
  FROM lexicon_entries WHERE isfinite(frequency_index)
), e AS (SELECT min(f) AS lo, max(f) - min(f) AS w FROM s),
c AS (SELECT v, ['very rare', 'rare', 'scarce', 'uncommon'][1 + (f >= lo + w / 4)::INT + (f >= lo + 2 * w / 4)::INT + (f >= lo + 3 * w / 4)::INT] AS rarity FROM s, e),
g AS (SELECT rarity, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM c GROUP BY 1 HAVING count(*) > 1 AND stddev_samp(v) > 0)
SELECT rarity, i AS grid_index, lo + i * (hi - lo) / 99 AS x,
  (SELECT sum(exp(-pow(lo + i * (hi - lo) / 99 - v, 2) / (2 * h * h))) FROM c WHERE c.rarity = g.rarity) / (n * h * sqrt(2 * pi())) AS density
FROM g, range(100) t(i)
"""
