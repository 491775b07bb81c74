"""Reference SQL (DuckDB dialect) for the loans jobs, over tables registered under their names."""

_CODES = "('A', 'E', 'BB', 'TP')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_KNOWN_AUTHOR = "author IS NOT NULL AND trim(author) NOT IN ('', '-')"
_FIELDS = ["annee", "nbre_de_prets", "titre", "auteur", "editeur", "indice", "bib", "cote", "cat_1", "cat_2"]


def _mojibake(expr: str) -> str:
    for bad, good in [("ãa", "â"), ("ãe", "ê"), ("ãi", "î"), ("ão", "ô"), ("ãu", "û"), ("âe", "é"), ("áa", "à"),
                      ("áe", "è"), ("ðc", "ç")]:
        expr = f"replace({expr}, '{bad}', '{good}')"
    return expr


def _repaired(i: int) -> str:
    shifted = f"v[{i + 1}]" if i < 10 else "''"
    moved = f"nullif(CASE WHEN {i} < dp THEN v[{i}] ELSE {shifted} END, '')"
    return f"CASE WHEN repaired THEN {moved} ELSE v[{i}] END AS f{i}"


def _whole(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({expr}), {_NUM}) AND CAST(trim({expr}) AS DOUBLE) = "
            f"floor(CAST(trim({expr}) AS DOUBLE)) THEN CAST(CAST(trim({expr}) AS DOUBLE) AS INTEGER) END")


MISSING_YEARS = """
WITH types AS (SELECT media_type FROM library_loans UNION SELECT media_type FROM loan_availability),
last AS (
  SELECT t.media_type, coalesce(max(l.year), 2010) AS last FROM types t LEFT JOIN library_loans l USING (media_type)
  GROUP BY 1
),
ok AS (SELECT DISTINCT media_type, year FROM loan_availability WHERE probe_status = 'ok'),
r AS (
  SELECT ok.media_type, ok.year, last, row_number() OVER (PARTITION BY ok.media_type ORDER BY ok.year) AS rn
  FROM ok JOIN last USING (media_type) WHERE ok.year > last
)
SELECT media_type, CAST(year AS INTEGER) AS year FROM r WHERE year - rn = last
"""

FETCH_CLEAN = f"""
WITH f AS (
  SELECT record_id, media_type, [{', '.join(_FIELDS)}] AS v FROM loan_fetches
), k AS (
  SELECT *, list_transform(v, lambda x: trim(x)) AS tv FROM f
), r AS (
  SELECT *,
    coalesce(list_position(tv[1:9], '-'), 0) AS dp,
    NOT coalesce(tv[9] IN {_CODES}, false) AND coalesce(tv[10] IN {_CODES}, false)
      AND coalesce(list_position(tv[1:9], '-'), 0) > 0 AS repaired
  FROM k
), g AS (
  SELECT record_id, media_type, repaired, {', '.join(_repaired(i) for i in range(1, 11))} FROM r
), typed AS (
  SELECT *, {_whole('f1')} AS year, {_whole('f2')} AS nb_loans FROM g
)
SELECT record_id, year, nb_loans,
  {_mojibake('f3')} AS title, {_mojibake('f4')} AS author, {_mojibake('f5')} AS publisher,
  {_mojibake('f6')} AS classification, {_mojibake('f7')} AS library, {_mojibake('f8')} AS spine_label,
  CASE WHEN trim({_mojibake('f9')}) IN {_CODES} THEN trim({_mojibake('f9')})
       WHEN contains({_mojibake('f9')}, 'BB') THEN 'BB' WHEN contains({_mojibake('f9')}, 'TP') THEN 'TP'
       WHEN contains({_mojibake('f9')}, 'A') THEN 'A' WHEN contains({_mojibake('f9')}, 'E') THEN 'E' END AS audience,
  {_mojibake('f10')} AS media_subtype, media_type, repaired
FROM typed WHERE year IS NOT NULL AND nb_loans IS NOT NULL
"""

UPSERT_REFRESH = f"""
WITH c AS ({FETCH_CLEAN}),
both_ AS (
  SELECT year, nb_loans, title, author, publisher, classification, library, spine_label, audience, media_subtype,
         media_type, 0 AS src, row_number() OVER () AS ord FROM library_loans
  UNION ALL
  SELECT year, nb_loans, title, author, publisher, classification, library, spine_label, audience, media_subtype,
         media_type, 1, record_id FROM c
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, title, author, media_type, nb_loans ORDER BY src DESC, ord DESC) AS rn
  FROM both_
)
SELECT year, nb_loans, title, author, publisher, classification, library, spine_label, audience, media_subtype, media_type
FROM r WHERE rn = 1
"""

COVERAGE_MANIFEST = """
SELECT coalesce(CAST(min(year) AS VARCHAR), 'unknown') AS first_year, coalesce(CAST(max(year) AS VARCHAR), 'unknown') AS last_year,
       count(*) AS row_count, list_sort(list(DISTINCT media_type) FILTER (WHERE media_type IS NOT NULL)) AS media_types
FROM library_loans
"""

FIELD_TYPES = f"""
WITH u AS (
  UNPIVOT (SELECT {', '.join(_FIELDS)} FROM loan_fetches) ON {', '.join(_FIELDS)} INTO NAME column_name VALUE value
), v AS (SELECT column_name, trim(value) AS t FROM u WHERE value IS NOT NULL AND trim(value) <> ''),
a AS (
  SELECT column_name, count(*) AS checked,
    count(*) FILTER (WHERE NOT (regexp_matches(t, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(t, '%Y-%m-%d') IS NOT NULL)) AS nd,
    count(*) FILTER (WHERE NOT regexp_matches(t, {_NUM})) AS nn
  FROM v GROUP BY 1
), names AS (SELECT unnest([{', '.join(repr(f) for f in _FIELDS)}]) AS column_name)
SELECT column_name,
  CASE WHEN checked > 0 AND nd = 0 THEN 'date' WHEN checked > 0 AND nn = 0 THEN 'double' ELSE 'string' END AS inferred_type,
  coalesce(checked, 0) AS checked
FROM names LEFT JOIN a USING (column_name)
"""

NULL_SPLIT = """
SELECT *, author IS NOT NULL AND year IS NOT NULL AS kept FROM library_loans
"""

_LOAN_COLS = ["year", "nb_loans", "title", "author", "publisher", "classification", "library", "spine_label",
              "audience", "media_subtype", "media_type"]

NULL_PROFILE = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
     f"count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0) AS null_fraction FROM library_loans" for c in _LOAN_COLS]
    + ["SELECT '*', count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in _LOAN_COLS)
       + "), count(*) FILTER (WHERE " + " OR ".join(f"{c} IS NULL" for c in _LOAN_COLS)
       + ") / nullif(count(*), 0) FROM library_loans"]
)

NULL_MAP = "\nUNION ALL\n".join(
    f"SELECT year, '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS null_rate "
    f"FROM library_loans GROUP BY year" for c in _LOAN_COLS if c != "year"
)

COLUMN_DUPLICATION = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, (SELECT count(*) FROM library_loans) - count(*) AS duplicate_rows,
  round_even(100.0 * ((SELECT count(*) FROM library_loans) - count(*)) / (SELECT count(*) FROM library_loans), 3) AS duplicate_pct,
  count(*) FILTER (WHERE n > 1) AS repeated_values
FROM (SELECT CAST({c} AS VARCHAR) AS v, count(*) AS n FROM library_loans GROUP BY 1)""" for c in _LOAN_COLS
)

VALUE_COUNTS = """
SELECT media_type, audience, count(*) AS row_count, count(*) / (SELECT count(*) FROM library_loans) AS share,
       CAST(coalesce(sum(nb_loans), 0) AS BIGINT) AS loans
FROM library_loans GROUP BY 1, 2
"""

YEARLY_TOTALS = """
WITH t AS (SELECT year, CAST(coalesce(sum(nb_loans), 0) AS BIGINT) AS total_loans FROM library_loans GROUP BY year)
SELECT year, total_loans, avg(total_loans) OVER () AS mean_of_totals,
       (SELECT quantile_cont(total_loans, 0.5) FROM t) AS median_of_totals
FROM t
"""

YEAR_MEDIA_PIVOT = """
WITH s AS (
  SELECT year,
    CAST(coalesce(sum(nb_loans) FILTER (WHERE media_type = 'imprimes'), 0) AS BIGINT) AS imprimes,
    CAST(coalesce(sum(nb_loans) FILTER (WHERE media_type = 'films'), 0) AS BIGINT) AS films,
    CAST(coalesce(sum(nb_loans) FILTER (WHERE media_type = 'cds'), 0) AS BIGINT) AS cds
  FROM library_loans WHERE year IS NOT NULL GROUP BY year
)
SELECT year, imprimes, films, cds,
  imprimes / nullif(imprimes + films + cds, 0) AS share_imprimes,
  films / nullif(imprimes + films + cds, 0) AS share_films,
  cds / nullif(imprimes + films + cds, 0) AS share_cds
FROM s
"""

CONTRACT_VIOLATIONS = f"""
SELECT rule, violations FROM (
  SELECT
    count(*) FILTER (WHERE year IS NULL) AS year_required,
    count(*) FILTER (WHERE year IS NOT NULL AND year NOT BETWEEN 2011 AND 2026) AS year_range,
    count(*) FILTER (WHERE nb_loans < 0) AS loans_non_negative,
    count(*) FILTER (WHERE title IS NULL OR trim(title) = '') AS title_required,
    count(*) FILTER (WHERE audience IS NOT NULL AND audience NOT IN {_CODES}) AS audience_allowed,
    count(*) FILTER (WHERE library IS NOT NULL AND NOT regexp_matches(library, '^[A-Z]+$')) AS library_pattern,
    count(*) FILTER (WHERE media_type IS NULL OR media_type NOT IN ('imprimes', 'films', 'cds')) AS media_type_allowed
  FROM library_loans
) UNPIVOT (violations FOR rule IN (year_required, year_range, loans_non_negative, title_required, audience_allowed,
                                    library_pattern, media_type_allowed))
"""

BOX_SUMMARY = """
WITH v AS (SELECT media_type, nb_loans AS x FROM library_loans WHERE nb_loans IS NOT NULL),
q AS (
  SELECT media_type, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1
)
SELECT q.media_type, n, q1, median, q3, q3 - q1 AS iqr,
  CAST(min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS BIGINT) AS lower_whisker,
  CAST(max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS BIGINT) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.media_type IS NOT DISTINCT FROM v.media_type
GROUP BY q.media_type, n, q1, median, q3
"""

IQR_OUTLIERS = """
WITH q AS (SELECT quantile_cont(nb_loans, 0.25) AS q1, quantile_cont(nb_loans, 0.75) AS q3 FROM library_loans)
SELECT year, title, author, media_type, nb_loans, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM library_loans, q WHERE nb_loans < q1 - 1.5 * (q3 - q1) OR nb_loans > q3 + 1.5 * (q3 - q1)
"""

LOG_Z_OUTLIERS = """
WITH p AS (SELECT *, ln(1 + nb_loans) AS l FROM library_loans WHERE nb_loans > 0),
m AS (SELECT avg(l) AS mu, stddev_pop(l) AS sd FROM p)
SELECT year, title, author, media_type, nb_loans, (l - mu) / sd AS z FROM p, m WHERE sd > 0 AND abs((l - mu) / sd) > 3
"""

_ITEMS = "SELECT title, CAST(coalesce(sum(nb_loans), 0) AS BIGINT) AS total FROM library_loans GROUP BY title"

TITLE_GINI = f"""
WITH items AS (
  SELECT 'all' AS scope, title, CAST(coalesce(sum(nb_loans), 0) AS BIGINT) AS total FROM library_loans GROUP BY title
  UNION ALL
  SELECT media_type, title, CAST(coalesce(sum(nb_loans), 0) AS BIGINT) FROM library_loans WHERE media_type IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY scope ORDER BY total) AS i FROM items)
SELECT scope, count(*) AS items, CAST(sum(total) AS BIGINT) AS total,
  CASE WHEN sum(total) = 0 THEN 0.0
       ELSE 2.0 * sum(i * total) / (count(*) * sum(total)) - (count(*) + 1.0) / count(*) END AS gini
FROM r GROUP BY scope
"""

LORENZ_CURVE = f"""
WITH items AS ({_ITEMS}),
r AS (SELECT row_number() OVER (ORDER BY total, title) AS i, sum(total) OVER (ORDER BY total, title ROWS UNBOUNDED PRECEDING) AS c FROM items),
t AS (SELECT count(*) AS n, sum(total) AS s FROM items)
SELECT 0 AS i, 0.0 AS item_share, 0.0 AS value_share
UNION ALL
SELECT i, i / n, c / s FROM r, t WHERE s > 0
"""

PARETO_RANK = f"""
WITH items AS ({_ITEMS}),
r AS (
  SELECT row_number() OVER (ORDER BY total DESC, title ASC NULLS LAST) AS rank, title, total,
         sum(total) OVER (ORDER BY total DESC, title ASC NULLS LAST ROWS UNBOUNDED PRECEDING) AS c
  FROM items
), t AS (SELECT count(*) AS n, sum(total) AS s FROM items)
SELECT rank, title, total, c / nullif(s, 0) AS cum_share, rank <= ceil(0.01 * n) AS in_top_percent FROM r, t
"""

PERIOD_MOVERS = """
WITH y AS (SELECT DISTINCT year FROM library_loans WHERE year IS NOT NULL ORDER BY year DESC LIMIT 2),
ly AS (SELECT max(year) AS last, min(year) AS prev FROM y),
s AS (
  SELECT title,
    CAST(coalesce(sum(nb_loans) FILTER (WHERE year = prev), 0) AS BIGINT) AS prev_loans,
    CAST(coalesce(sum(nb_loans) FILTER (WHERE year = last), 0) AS BIGINT) AS last_loans
  FROM library_loans, ly WHERE year IN (prev, last) GROUP BY title
)
SELECT title, prev_loans, last_loans, last_loans - prev_loans AS change,
  CASE WHEN prev_loans = 0 THEN (CASE WHEN last_loans - prev_loans > 0 THEN 'infinity'::DOUBLE ELSE 0.0 END)
       ELSE (last_loans - prev_loans) / prev_loans END AS rel_change,
  row_number() OVER (ORDER BY last_loans - prev_loans DESC, title ASC NULLS LAST) AS gain_rank,
  row_number() OVER (ORDER BY last_loans - prev_loans ASC, title ASC NULLS LAST) AS loss_rank
FROM s
"""

YOY_MATRIX = """
WITH top AS (
  SELECT title FROM library_loans WHERE title IS NOT NULL GROUP BY title ORDER BY sum(nb_loans) DESC, title LIMIT 50
), years AS (SELECT DISTINCT year FROM library_loans WHERE year IS NOT NULL),
cells AS (
  SELECT t.title, y.year, CAST(coalesce((SELECT sum(nb_loans) FROM library_loans l WHERE l.title = t.title AND l.year = y.year), 0) AS BIGINT) AS loans
  FROM top t, years y
)
SELECT title, year, loans,
  CASE WHEN lag(loans) OVER w <> 0 THEN (loans - lag(loans) OVER w) / lag(loans) OVER w END AS yoy_change
FROM cells WINDOW w AS (PARTITION BY title ORDER BY year)
"""

TOP_AUTHORS = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(nb_loans) DESC, author) AS INTEGER) AS rank, author, CAST(sum(nb_loans) AS BIGINT) AS loans
FROM library_loans WHERE {_KNOWN_AUTHOR} GROUP BY author ORDER BY loans DESC, author LIMIT 20
"""

TOP_AUTHORS_PER_AUDIENCE = f"""
WITH s AS (
  SELECT audience, author, CAST(sum(nb_loans) AS BIGINT) AS loans FROM library_loans
  WHERE audience IS NOT NULL AND {_KNOWN_AUTHOR} GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY audience ORDER BY loans DESC, author) AS rank FROM s)
SELECT audience, CAST(rank AS INTEGER) AS rank, author, loans FROM r WHERE rank <= 5
"""

LEADERBOARDS = f"""
WITH b AS (SELECT * FROM library_loans WHERE {_KNOWN_AUTHOR}),
periods AS (SELECT year AS p, * FROM b WHERE year IS NOT NULL UNION ALL SELECT NULL AS p, * FROM b),
scoped AS (
  SELECT p, 'all' AS scope, NULL AS segment, * FROM periods
  UNION ALL SELECT p, 'audience', audience, * FROM periods WHERE audience IS NOT NULL
  UNION ALL SELECT p, 'media_type', media_type, * FROM periods WHERE media_type IS NOT NULL
), listed AS (
  SELECT p, scope, segment, 'author' AS list, author AS name, nb_loans FROM scoped
  UNION ALL SELECT p, scope, segment, 'title', title, nb_loans FROM scoped WHERE title IS NOT NULL
), s AS (SELECT p, scope, segment, list, name, CAST(sum(nb_loans) AS BIGINT) AS loans FROM listed GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY p, scope, segment, list ORDER BY loans DESC, name) AS rank FROM s)
SELECT p AS year, scope, segment, list, CAST(rank AS INTEGER) AS rank, name, loans FROM r WHERE rank <= 3
"""

FETCH_REPAIR_REPORT = f"""
WITH k AS (
  SELECT list_transform([{', '.join(_FIELDS)}], lambda x: trim(x)) AS tv FROM loan_fetches
), r AS (
  SELECT coalesce(tv[9] IN {_CODES}, false) AS anchor_ok,
    NOT coalesce(tv[9] IN {_CODES}, false) AND coalesce(tv[10] IN {_CODES}, false)
      AND coalesce(list_position(tv[1:9], '-'), 0) > 0 AS repaired
  FROM k
)
SELECT CASE WHEN repaired THEN 'repaired' WHEN NOT anchor_ok THEN 'unrepairable' ELSE 'valid' END AS outcome,
       count(*) AS records
FROM r GROUP BY 1
"""

BRANCH_PROFILE = """
WITH p AS (SELECT library, year, count(*) AS rows, CAST(coalesce(sum(nb_loans), 0) AS BIGINT) AS loans FROM library_loans GROUP BY 1, 2)
SELECT library, year, rows, loans, loans / nullif(sum(loans) OVER (PARTITION BY year), 0) AS share FROM p
"""

TITLE_TREND = """
WITH d AS (SELECT * FROM library_loans WHERE title IS NOT NULL AND year IS NOT NULL),
years AS (SELECT DISTINCT year FROM d),
titles AS (SELECT DISTINCT title FROM d),
sums AS (SELECT title, year, sum(nb_loans) AS s FROM d GROUP BY 1, 2),
series AS (
  SELECT t.title, y.year, CAST(coalesce(s.s, 0) AS DOUBLE) AS loans
  FROM titles t CROSS JOIN years y LEFT JOIN sums s ON s.title = t.title AND s.year = y.year
),
fit AS (
  SELECT title, count(*) AS years, CAST(sum(loans) AS BIGINT) AS total,
         count(*) * sum(CAST(year AS HUGEINT) * CAST(loans AS HUGEINT)) - sum(year) * sum(CAST(loans AS HUGEINT)) AS num,
         count(*) * sum(CAST(year AS HUGEINT) * year) - sum(year) * sum(year) AS den
  FROM series GROUP BY title
)
SELECT title, years, total, CASE WHEN den <> 0 THEN CAST(num AS DOUBLE) / CAST(den AS DOUBLE) END AS slope,
       row_number() OVER (ORDER BY num DESC, title) AS rising_rank
FROM fit
"""

TOP_YEARS_PER_SEGMENT = """
WITH s AS (
  SELECT 'audience' AS scope, audience AS segment, year, nb_loans, 10 AS k FROM library_loans
  UNION ALL SELECT 'media_type', media_type, year, nb_loans, 8 FROM library_loans
), t AS (
  SELECT scope, segment, year, k, sum(nb_loans) AS loans FROM s
  WHERE segment IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
SELECT scope, segment, row_number() OVER (PARTITION BY scope, segment ORDER BY loans DESC NULLS LAST, year) AS rank, year, loans
FROM t QUALIFY rank <= k
"""

YEAR_AVAILABILITY = """
WITH p AS (
  SELECT *, http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS answered
  FROM loan_pages WHERE page_limit = 1
  QUALIFY row_number() OVER (PARTITION BY media_type, year ORDER BY fetched_at DESC NULLS LAST, page_id DESC) = 1
), c AS (SELECT *, CASE WHEN answered THEN body ->> '$.total_count' END AS total FROM p)
SELECT media_type, year, CASE WHEN answered AND TRY_CAST(total AS DOUBLE) > 0 THEN 'ok'
  WHEN answered AND (total IS NULL OR TRY_CAST(total AS DOUBLE) = 0) THEN 'empty' ELSE 'error' END AS probe_status,
  fetched_at AS probed_at FROM c
"""

_COUNTING_PAGES = """
  SELECT *, CAST(json_extract(body, '$.results') AS JSON[]) AS recs, TRY_CAST(json_extract_string(body, '$.total_count') AS BIGINT) AS total
  FROM loan_pages WHERE page_limit != 1 AND http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
"""

PAGE_RECORDS = f"""
WITH p AS ({_COUNTING_PAGES}), r AS (
  SELECT request_id, page_offset + i - 1 AS position, media_type, recs[i] AS j
  FROM p, generate_series(1, len(recs)) t(i)
  QUALIFY row_number() OVER (PARTITION BY request_id, page_offset + i ORDER BY fetched_at DESC, page_id DESC) = 1
), c AS (
  SELECT request_id FROM r JOIN (SELECT request_id, max(total) AS total FROM p GROUP BY 1) USING (request_id)
  GROUP BY request_id, total HAVING count(*) FILTER (position < total) = total
)
SELECT request_id, position, media_type, json_extract_string(j, '$.annee') AS annee,
  json_extract_string(j, '$.nbre_de_prets') AS nbre_de_prets,
  json_extract_string(j, '$.titre') AS titre,
  json_extract_string(j, '$.auteur') AS auteur,
  json_extract_string(j, '$.editeur') AS editeur,
  json_extract_string(j, '$.indice') AS indice,
  json_extract_string(j, '$.bib') AS bib,
  json_extract_string(j, '$.cote') AS cote,
  json_extract_string(j, '$.cat_1') AS cat_1,
  json_extract_string(j, '$.cat_2') AS cat_2
FROM r WHERE request_id IN (FROM c)
"""

REQUEST_STATUS = f"""
WITH p AS ({_COUNTING_PAGES}), r AS (
  SELECT DISTINCT request_id, page_offset + i - 1 AS position FROM p, generate_series(1, len(recs)) t(i)
), e AS (
  SELECT a.request_id, any_value(a.media_type) AS media_type, any_value(a.year) AS year, any_value(a.library) AS library, max(p.total) AS expected
  FROM loan_pages a LEFT JOIN p USING (page_id) WHERE a.page_limit != 1 GROUP BY 1
)
SELECT request_id, media_type, year, library, expected, count(position) AS landed,
  coalesce(count(position) FILTER (position < expected) = expected, false) AS complete
FROM e LEFT JOIN r USING (request_id) GROUP BY 1, 2, 3, 4, 5
"""

PAGE_REPORT = f"""
WITH p AS ({_COUNTING_PAGES})
SELECT CASE WHEN p.page_id IS NOT NULL THEN 'ok' WHEN a.http_status = 200 THEN 'malformed' ELSE 'error_status' END AS outcome,
  count(*) AS pages, coalesce(sum(len(recs)), 0) AS records
FROM loan_pages a LEFT JOIN p USING (page_id) WHERE a.page_limit != 1 GROUP BY 1
"""
