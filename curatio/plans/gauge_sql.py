"""Reference SQL (DuckDB dialect) for the gauge jobs, over tables registered under their names.

Each constant states what one job returns, written independently of the Spark code, so the
tests can compare the two on the same Parquet tables.
"""

# Level with NaN read as missing.
_LEVEL = "CASE WHEN isnan(water_level_mm) THEN NULL ELSE water_level_mm END"

ALERT_EPISODES = f"""
WITH d AS (
  SELECT DISTINCT location_code, record_date FROM gauge_readings
  WHERE record_date IS NOT NULL AND {_LEVEL} > 6000
), g AS (
  SELECT *, record_date - CAST(row_number() OVER (PARTITION BY location_code ORDER BY record_date) AS INTEGER) AS grp
  FROM d
)
SELECT location_code, min(record_date) AS start_date, max(record_date) AS end_date,
       CAST(max(record_date) - min(record_date) + 1 AS INTEGER) AS days
FROM g GROUP BY location_code, grp
"""

LONGEST_EPISODES = f"""
WITH e AS ({ALERT_EPISODES})
SELECT * FROM e WHERE days = (SELECT max(days) FROM e)
"""

ALERT_SUMMARY = f"""
WITH r AS (SELECT location_code, CASE WHEN {_LEVEL} > 6000 THEN water_level_mm END AS a FROM gauge_readings),
e AS ({ALERT_EPISODES}),
lr AS (SELECT location_code, max(days) AS longest_run FROM e GROUP BY 1),
s AS (
  SELECT location_code, count(a) AS alert_count, avg(a) AS mean, quantile_cont(a, 0.5) AS median,
         min(a) AS min, max(a) AS max, stddev_pop(a) AS std
  FROM r GROUP BY location_code
)
SELECT s.*, CAST(coalesce(lr.longest_run, 0) AS INTEGER) AS longest_run
FROM s LEFT JOIN lr USING (location_code)
"""

ALERT_SEASONALITY = f"""
SELECT CAST(month(record_date) AS INTEGER) AS month, strftime(make_date(2000, month(record_date), 1), '%B') AS month_name,
       count(*) AS alerts,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(month(record_date) AS INTEGER)) AS INTEGER) AS rank
FROM gauge_readings WHERE record_date IS NOT NULL AND {_LEVEL} > 6000
GROUP BY 1, 2
"""

SERIES_COVERAGE = f"""
SELECT station_code, min(record_date) AS first_date, max(record_date) AS last_date, count(*) AS row_count,
       count(DISTINCT record_date) AS distinct_days,
       count(DISTINCT CASE WHEN {_LEVEL} IS NOT NULL THEN record_date END) AS level_days
FROM gauge_readings GROUP BY station_code
"""

MONTHLY_MEAN = f"""
SELECT station_code, CAST(date_trunc('month', record_date) AS DATE) AS month,
       avg({_LEVEL}) AS mean_level, count({_LEVEL}) AS readings
FROM gauge_readings WHERE record_date IS NOT NULL GROUP BY 1, 2
"""

LEVEL_DESCRIBE = f"""
WITH v AS (SELECT station_code, {_LEVEL} AS l FROM gauge_readings)
SELECT station_code, count(l) AS n, avg(l) AS mean, stddev_samp(l) AS std, min(l) AS min,
       quantile_cont(l, 0.25) AS p25, quantile_cont(l, 0.5) AS p50, quantile_cont(l, 0.75) AS p75, max(l) AS max
FROM v GROUP BY station_code
UNION ALL
SELECT NULL, count(l), avg(l), stddev_samp(l), min(l), quantile_cont(l, 0.25), quantile_cont(l, 0.5),
       quantile_cont(l, 0.75), max(l)
FROM v
"""

LEVEL_MOMENTS = f"""
WITH v AS (SELECT station_code, {_LEVEL} AS l FROM gauge_readings WHERE {_LEVEL} IS NOT NULL),
c AS (SELECT station_code, l, count(*) AS k FROM v GROUP BY 1, 2),
m AS (
  SELECT station_code, min(l) AS mode FROM (
    SELECT *, max(k) OVER (PARTITION BY station_code) AS mk FROM c
  ) WHERE k = mk GROUP BY 1
),
s AS (
  SELECT station_code, count(l) AS n, avg(l) AS mean, quantile_cont(l, 0.5) AS median, stddev_samp(l) AS std,
         var_pop(l) AS vp, skewness(l) AS sk, kurtosis(l) AS ku
  FROM v GROUP BY 1
)
SELECT s.station_code, n, mean, median, m.mode, std,
       CASE WHEN n >= 3 AND vp > 0 THEN sk END AS skew,
       CASE WHEN n >= 4 AND vp > 0 THEN ku END AS kurtosis
FROM s JOIN m USING (station_code)
"""

LEVEL_TOP_TAIL = f"""
WITH v AS (SELECT station_code, record_date, {_LEVEL} AS l FROM gauge_readings),
t AS (SELECT quantile_cont(l, 0.99) AS th FROM v)
SELECT station_code, record_date, l AS water_level_mm, th AS threshold FROM v, t WHERE l >= th
"""

GROUP_Z_OUTLIERS = f"""
WITH r AS (
  SELECT location_code, station_code, record_date, {_LEVEL} AS l, date_trunc('month', record_date) AS m
  FROM gauge_readings WHERE record_date IS NOT NULL
), s AS (
  SELECT location_code, m, count(*) AS n, avg(l) AS mean, stddev_samp(l) AS std FROM r GROUP BY 1, 2
)
SELECT r.location_code, station_code, record_date, l AS water_level_mm, n, mean, std, (l - mean) / std AS z
FROM r JOIN s USING (location_code, m)
WHERE n > 1 AND std >= 1e-6 AND l IS NOT NULL AND abs((l - mean) / std) > 5.1
"""

OUTLIERS_IN_ALERT_EPISODES = f"""
WITH o AS ({GROUP_Z_OUTLIERS}), e AS ({ALERT_EPISODES})
SELECT o.location_code, o.station_code, o.record_date, o.water_level_mm, o.z, e.start_date, e.end_date
FROM o JOIN e ON o.location_code = e.location_code AND o.record_date BETWEEN e.start_date AND e.end_date
"""

FLOOD_FLAG = f"""
SELECT station_code, record_date, {_LEVEL} AS water_level_mm, coalesce({_LEVEL} > 6000, false) AS flood_alert
FROM gauge_readings
"""


def _label_case(col: str, mapping: dict[str, str]) -> str:
    exact = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    lowered = " ".join(f"WHEN lower({col}) = lower('{k}') THEN '{v}'" for k, v in mapping.items())
    return f"CASE {exact} {lowered} ELSE {col} END AS {col}"


LABEL_MAPPING = f"""
SELECT location_code, station_code, record_date, water_level_mm, data_production_date, validation_status_code,
  {_label_case('validation_status', {'Donnée validée': 'validated', 'Donnée brute': 'raw', 'Donnée pré-validée': 'pre-validated'})},
  production_method_code,
  {_label_case('production_method', {'Mesurée': 'measured', 'Calculée': 'calculated', 'Expertisée': 'expert-reviewed'})},
  quality_code,
  {_label_case('quality_assessment', {'Bonne': 'good', 'Non qualifiée': 'unqualified', 'Douteuse': 'dubious'})},
  longitude, latitude, measure_code
FROM gauge_readings
"""

RECORD_KEY = f"""
SELECT station_code, record_date, water_level_mm,
  CASE WHEN station_code IS NOT NULL AND record_date IS NOT NULL AND {_LEVEL} IS NOT NULL
       THEN station_code || '_' || strftime(record_date, '%Y-%m-%d') || '_' || CAST(water_level_mm AS VARCHAR) END
  AS record_key
FROM gauge_readings
"""

MISSING_PERIODS = """
WITH p AS (SELECT DISTINCT location_code, record_date AS d FROM gauge_readings WHERE record_date IS NOT NULL),
s AS (SELECT location_code, min(d) AS f, max(d) AS l FROM p GROUP BY 1),
days AS (SELECT location_code, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM s),
months AS (SELECT location_code, CAST(unnest(generate_series(date_trunc('month', f), date_trunc('month', l), INTERVAL 1 MONTH)) AS DATE) AS d FROM s),
years AS (SELECT location_code, CAST(unnest(generate_series(date_trunc('year', f), date_trunc('year', l), INTERVAL 1 YEAR)) AS DATE) AS d FROM s)
SELECT location_code, 'day' AS grain, strftime(d, '%Y-%m-%d') AS period FROM days
WHERE (location_code, d) NOT IN (SELECT location_code, d FROM p)
UNION ALL
SELECT location_code, 'month', strftime(d, '%Y-%m') FROM months
WHERE (location_code, d) NOT IN (SELECT location_code, CAST(date_trunc('month', d) AS DATE) FROM p)
UNION ALL
SELECT location_code, 'year', strftime(d, '%Y') FROM years
WHERE (location_code, d) NOT IN (SELECT location_code, CAST(date_trunc('year', d) AS DATE) FROM p)
"""

COVERAGE_MANIFEST = """
SELECT coalesce(strftime(min(record_date), '%Y-%m-%d'), 'unknown') AS coverage_start,
       coalesce(strftime(max(record_date), '%Y-%m-%d'), 'unknown') AS coverage_end,
       count(*) AS row_count, count(DISTINCT station_code) AS station_count
FROM gauge_readings
"""

UPDATE_START = """
WITH l AS (
  SELECT NULL AS station_code, max(record_date) AS last_date FROM gauge_readings
  UNION ALL
  SELECT station_code, max(record_date) FROM gauge_readings GROUP BY station_code
)
SELECT station_code, last_date,
  last_date IS NULL OR last_date < DATE '2026-03-08' AS update_needed,
  CASE WHEN last_date IS NULL THEN DATE '1900-01-01'
       WHEN last_date < DATE '2026-03-08' THEN CAST(last_date + 1 AS DATE) END AS start_date
FROM l
"""

PREFERRED_SOURCE = f"""
WITH r AS (
  SELECT g.location_code, g.record_date, g.station_code, g.data_production_date, {_LEVEL} AS l, s.priority
  FROM gauge_readings g LEFT JOIN gauge_stations s USING (station_code)
  WHERE g.record_date IS NOT NULL AND g.location_code IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY location_code, record_date
      ORDER BY priority ASC NULLS LAST, station_code, data_production_date DESC, l DESC NULLS LAST) AS rn,
    count(DISTINCT station_code) OVER (PARTITION BY location_code, record_date) AS station_count
  FROM r
)
SELECT location_code, record_date, station_code, l AS water_level_mm, CAST(station_count AS INTEGER) AS station_count
FROM ranked WHERE rn = 1
"""

TOP_LEVELS = f"""
WITH v AS (SELECT station_code, record_date, {_LEVEL} AS l FROM gauge_readings WHERE {_LEVEL} IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY l DESC, station_code, record_date) AS rank,
             max(l) OVER () AS mx FROM v)
SELECT CAST(rank AS INTEGER) AS rank, station_code, record_date, l AS water_level_mm, l = mx AS at_max
FROM r WHERE rank <= 10 OR l = mx
"""

DENSE_DAILY_SERIES = f"""
WITH v AS (SELECT station_code, record_date AS day, {_LEVEL} AS l FROM gauge_readings WHERE record_date IS NOT NULL),
daily AS (SELECT station_code, day, max(l) AS level FROM v GROUP BY 1, 2),
b AS (SELECT station_code, min(day) AS f, max(day) AS t FROM v GROUP BY 1),
cal AS (
  SELECT station_code, CAST(unnest(generate_series(make_date(year(f), 1, 1), make_date(year(t), 12, 31), INTERVAL 1 DAY)) AS DATE) AS day
  FROM b
)
SELECT station_code, day, CAST(year(day) AS INTEGER) AS year, CAST(dayofyear(day) AS INTEGER) AS day_of_year, level,
       level IS NULL AS is_missing
FROM cal LEFT JOIN daily USING (station_code, day)
"""

INTERPOLATED_SERIES = f"""
WITH d AS ({DENSE_DAILY_SERIES}),
w AS (
  SELECT *,
    last_value(level IGNORE NULLS) OVER (PARTITION BY station_code, year ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN level IS NOT NULL THEN day END IGNORE NULLS) OVER (PARTITION BY station_code, year ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
    first_value(level IGNORE NULLS) OVER (PARTITION BY station_code, year ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN level IS NOT NULL THEN day END IGNORE NULLS) OVER (PARTITION BY station_code, year ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd
  FROM d
)
SELECT station_code, day,
  CASE WHEN level IS NOT NULL THEN level
       WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (day - pd) / (nd - pd)
       ELSE coalesce(pv, nv) END AS level,
  is_missing
FROM w
"""

YEARLY_VARIABILITY = f"""
WITH d AS ({DENSE_DAILY_SERIES}),
y AS (
  SELECT station_code, year, count(level) AS days, max(level) AS max_level, stddev_samp(level) AS std
  FROM d WHERE NOT is_missing GROUP BY 1, 2
)
SELECT station_code, year, days, max_level, std,
  CASE WHEN std IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY station_code, std IS NULL ORDER BY std ASC, year ASC) AS INTEGER) END AS calm_rank,
  CASE WHEN std IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY station_code, std IS NULL ORDER BY std DESC, year ASC) AS INTEGER) END AS variable_rank
FROM y
"""

STABLE_YEARS = f"""
WITH d AS ({DENSE_DAILY_SERIES}),
v AS (SELECT station_code, year, day, level FROM d WHERE NOT is_missing),
y AS (
  SELECT station_code, year, count(*) AS n, stddev_pop(level) AS std_pop, min(level) AS min_level,
         max(level) AS max_level, quantile_cont(level, 0.5) AS median_level
  FROM v GROUP BY 1, 2 HAVING count(*) >= 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY station_code ORDER BY std_pop, year) AS rank FROM y)
SELECT r.station_code, CAST(rank AS INTEGER) AS rank, r.year, std_pop, min_level,
  (SELECT min(day) FROM v WHERE v.station_code = r.station_code AND v.year = r.year AND v.level = r.min_level) AS min_day,
  max_level,
  (SELECT min(day) FROM v WHERE v.station_code = r.station_code AND v.year = r.year AND v.level = r.max_level) AS max_day,
  median_level
FROM r WHERE rank <= 3
"""

YEARLY_HISTOGRAMS = f"""
WITH d AS (
  SELECT location_code, record_date, max({_LEVEL}) AS v FROM gauge_readings
  WHERE record_date IS NOT NULL GROUP BY 1, 2 HAVING max({_LEVEL}) IS NOT NULL
), r AS (SELECT location_code, min(v) AS lo, max(v) AS hi FROM d GROUP BY 1),
b AS (
  SELECT d.location_code, CAST(year(record_date) AS INTEGER) AS year, v, lo, (hi - lo) / 80 AS w FROM d JOIN r USING (location_code)
), k AS (
  SELECT location_code, year, v, lo, w, CAST(floor((v - lo) / nullif(w, 0)) AS INTEGER) AS g FROM b
)
SELECT location_code, year,
  CASE WHEN w = 0 THEN 0 ELSE least(greatest(
    CASE WHEN v < lo + g * w THEN g - 1 WHEN v >= lo + (g + 1) * w THEN g + 1 ELSE g END, 0), 79) END AS bin,
  count(*) AS count
FROM k GROUP BY 1, 2, 3
"""

LEVEL_HISTOGRAM = f"""
WITH v AS (SELECT {_LEVEL} AS v FROM gauge_readings WHERE {_LEVEL} IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v),
k AS (SELECT v, lo, w, CAST(floor((v - lo) / nullif(w, 0)) AS INTEGER) AS g FROM v, r),
c AS (
  SELECT CASE WHEN w = 0 THEN 0 ELSE least(greatest(
    CASE WHEN v < lo + g * w THEN g - 1 WHEN v >= lo + (g + 1) * w THEN g + 1 ELSE g END, 0), 49) END AS bin,
  count(*) AS count FROM k GROUP BY 1
)
SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS lower, lo + (i + 1) * w AS upper, coalesce(c.count, 0) AS count
FROM r, range(50) t(i) LEFT JOIN c ON c.bin = t.i
WHERE lo IS NOT NULL
"""

VALIDATION_REPORT = f"""
WITH g AS (
  SELECT count(*) AS row_count,
    avg({_LEVEL}) AS level_mean, min({_LEVEL}) AS level_min, max({_LEVEL}) AS level_max,
    count(*) FILTER (WHERE {_LEVEL} > 6000) AS alert_count,
    CAST(min(record_date) - DATE '1970-01-01' AS DOUBLE) AS first_date,
    CAST(max(record_date) - DATE '1970-01-01' AS DOUBLE) AS last_date
  FROM gauge_readings
)
SELECT 'row_count' AS metric, NULL AS key, CAST(row_count AS DOUBLE) AS value FROM g
UNION ALL SELECT 'column_count', NULL, 14.0
UNION ALL SELECT 'level_mean', NULL, level_mean FROM g
UNION ALL SELECT 'level_min', NULL, level_min FROM g
UNION ALL SELECT 'level_max', NULL, level_max FROM g
UNION ALL SELECT 'alert_count', NULL, alert_count FROM g
UNION ALL SELECT 'alert_rate', NULL, alert_count / row_count FROM g
UNION ALL SELECT 'first_date', NULL, first_date FROM g
UNION ALL SELECT 'last_date', NULL, last_date FROM g
UNION ALL SELECT 'null_count', name, CAST(n AS DOUBLE) FROM (
  UNPIVOT (
    SELECT count(*) FILTER (WHERE location_code IS NULL) AS location_code,
      count(*) FILTER (WHERE station_code IS NULL) AS station_code,
      count(*) FILTER (WHERE record_date IS NULL) AS record_date,
      count(*) FILTER (WHERE {_LEVEL} IS NULL) AS water_level_mm,
      count(*) FILTER (WHERE data_production_date IS NULL) AS data_production_date,
      count(*) FILTER (WHERE validation_status_code IS NULL) AS validation_status_code,
      count(*) FILTER (WHERE validation_status IS NULL) AS validation_status,
      count(*) FILTER (WHERE production_method_code IS NULL) AS production_method_code,
      count(*) FILTER (WHERE production_method IS NULL) AS production_method,
      count(*) FILTER (WHERE quality_code IS NULL) AS quality_code,
      count(*) FILTER (WHERE quality_assessment IS NULL) AS quality_assessment,
      count(*) FILTER (WHERE longitude IS NULL) AS longitude,
      count(*) FILTER (WHERE latitude IS NULL) AS latitude,
      count(*) FILTER (WHERE measure_code IS NULL) AS measure_code
    FROM gauge_readings
  ) ON COLUMNS(*) INTO NAME name VALUE n
)
UNION ALL SELECT 'rows_per_station', station_code, CAST(count(*) AS DOUBLE) FROM gauge_readings GROUP BY station_code
UNION ALL SELECT 'status_count', coalesce(validation_status, 'null'), CAST(count(*) AS DOUBLE) FROM gauge_readings GROUP BY validation_status
"""

# Records of good pages, parsed with DuckDB's JSON functions.
PAGE_RECORDS = """
WITH p AS (
  SELECT page_id, CAST(json_extract(body, '$.data') AS JSON[]) AS recs
  FROM gauge_pages WHERE http_status = 200 AND json_valid(body)
), r AS (
  SELECT page_id, CAST(i - 1 AS INTEGER) AS record_pos, recs[i] AS j
  FROM p, generate_series(1, len(recs)) t(i)
), t AS (
  SELECT page_id, record_pos,
    json_extract_string(j, '$.code_site') AS location_code,
    json_extract_string(j, '$.code_station') AS station_code,
    try_strptime(left(json_extract_string(j, '$.date_obs_elab'), 10), '%Y-%m-%d') AS d,
    json_extract_string(j, '$.resultat_obs_elab') AS lvl,
    json_extract_string(j, '$.date_prod') AS prod,
    json_extract_string(j, '$.code_statut') AS c1, json_extract_string(j, '$.libelle_statut') AS validation_status,
    json_extract_string(j, '$.code_methode') AS c2, json_extract_string(j, '$.libelle_methode') AS production_method,
    json_extract_string(j, '$.code_qualification') AS c3,
    json_extract_string(j, '$.libelle_qualification') AS quality_assessment,
    json_extract_string(j, '$.longitude') AS lon, json_extract_string(j, '$.latitude') AS lat,
    json_extract_string(j, '$.grandeur_hydro_elab') AS measure_code
  FROM r
)
SELECT page_id, record_pos, location_code, station_code,
  CASE WHEN regexp_matches(left(json_extract_string(j2.j, '$.date_obs_elab'), 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(d AS DATE) END AS record_date,
  CASE WHEN regexp_matches(trim(lvl), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(lvl) AS DOUBLE) END AS water_level_mm,
  try_cast(prod AS TIMESTAMPTZ) AS data_production_date,
  try_cast(c1 AS INTEGER) AS validation_status_code, validation_status,
  try_cast(c2 AS INTEGER) AS production_method_code, production_method,
  try_cast(c3 AS INTEGER) AS quality_code, quality_assessment,
  CASE WHEN regexp_matches(trim(lon), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(lon) AS DOUBLE) END AS longitude,
  CASE WHEN regexp_matches(trim(lat), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(trim(lat) AS DOUBLE) END AS latitude,
  measure_code
FROM t JOIN r AS j2 USING (page_id, record_pos)
"""

NEW_ROWS = f"""
WITH pr AS ({PAGE_RECORDS})
SELECT * FROM pr WHERE NOT EXISTS (
  SELECT 1 FROM gauge_readings g
  WHERE g.station_code IS NOT DISTINCT FROM pr.station_code
    AND g.record_date IS NOT DISTINCT FROM pr.record_date
    AND (CASE WHEN isnan(g.water_level_mm) THEN NULL ELSE g.water_level_mm END) IS NOT DISTINCT FROM pr.water_level_mm
)
"""

REVISIONS = f"""
WITH v AS (
  SELECT station_code, record_date, {_LEVEL} AS l, data_production_date AS p FROM gauge_readings
  WHERE record_date IS NOT NULL AND {_LEVEL} IS NOT NULL
), g AS (SELECT station_code, record_date, count(DISTINCT l) AS versions FROM v GROUP BY 1, 2 HAVING count(DISTINCT l) > 1),
f AS (SELECT *, row_number() OVER (PARTITION BY station_code, record_date ORDER BY p, l) AS a,
             row_number() OVER (PARTITION BY station_code, record_date ORDER BY p DESC, l DESC) AS b FROM v)
SELECT g.station_code, g.record_date, versions, f1.l AS first_level, f1.p AS first_produced, f2.l AS last_level,
       f2.p AS last_produced
FROM g JOIN f f1 ON f1.station_code = g.station_code AND f1.record_date = g.record_date AND f1.a = 1
JOIN f f2 ON f2.station_code = g.station_code AND f2.record_date = g.record_date AND f2.b = 1
"""

STATION_LAG = """
WITH s AS (
  SELECT location_code, station_code, max(record_date) AS last_date FROM gauge_readings
  WHERE record_date IS NOT NULL GROUP BY 1, 2
)
SELECT location_code, station_code, last_date, max(last_date) OVER (PARTITION BY location_code) AS site_last_date,
       CAST(max(last_date) OVER (PARTITION BY location_code) - last_date AS INTEGER) AS lag_days
FROM s
"""

YEAR_DAY_MATRIX = f"""
WITH d AS ({DENSE_DAILY_SERIES})
SELECT station_code, year,
  CASE WHEN count(*) = 365 THEN list_append(list(level ORDER BY day_of_year), NULL)
       ELSE list(level ORDER BY day_of_year) END AS levels,
  min(level) AS min_level, max(level) AS max_level
FROM d GROUP BY station_code, year
"""

_EXPORT = (
    "location_code, station_code, record_date, {lvl} AS water_level_mm, coalesce({lvl} > 6000, false) AS flood_alert, "
    "data_production_date, validation_status_code, {vs}, production_method_code, {pm}, quality_code, {qa}, "
    "longitude, latitude, measure_code"
).format(
    lvl=_LEVEL,
    vs=_label_case('validation_status', {'Donnée validée': 'validated', 'Donnée brute': 'raw', 'Donnée pré-validée': 'pre-validated'}),
    pm=_label_case('production_method', {'Mesurée': 'measured', 'Calculée': 'calculated', 'Expertisée': 'expert-reviewed'}),
    qa=_label_case('quality_assessment', {'Bonne': 'good', 'Non qualifiée': 'unqualified', 'Douteuse': 'dubious'}),
)

APPEND_REFRESH = f"""
WITH n AS ({NEW_ROWS}),
landed AS (
  SELECT n.*, row_number() OVER (
      PARTITION BY n.station_code, n.record_date, n.water_level_mm
      ORDER BY p.fetched_at, n.page_id, n.record_pos) AS rn
  FROM n JOIN gauge_pages p USING (page_id)
),
merged AS (
  SELECT location_code, station_code, record_date, water_level_mm, data_production_date, validation_status_code,
         validation_status, production_method_code, production_method, quality_code, quality_assessment,
         longitude, latitude, measure_code
  FROM gauge_readings
  UNION ALL
  SELECT location_code, station_code, record_date, water_level_mm, data_production_date, validation_status_code,
         validation_status, production_method_code, production_method, quality_code, quality_assessment,
         longitude, latitude, measure_code
  FROM landed WHERE rn = 1
)
SELECT {_EXPORT} FROM merged
"""

SITE_Z_OUTLIERS = """
WITH r AS (SELECT *, CASE WHEN NOT isnan(water_level_mm) THEN water_level_mm END AS l FROM gauge_readings),
s AS (SELECT location_code, count(*) AS n, avg(l) AS mean, stddev_samp(l) AS std FROM r GROUP BY 1)
SELECT location_code, station_code, record_date, l AS water_level_mm, n, mean, std, (l - mean) / std AS z
FROM r JOIN s USING (location_code) WHERE n > 1 AND std >= 1e-6 AND abs((l - mean) / std) > 5.1
"""

SITE_FLOOD_RETURN_PERIODS = """
WITH r AS (
  SELECT location_code, year(record_date) AS year, record_date, water_level_mm AS l,
         max(water_level_mm) OVER (PARTITION BY location_code, year(record_date)) AS peak
  FROM gauge_readings WHERE NOT isnan(water_level_mm) AND record_date IS NOT NULL
), p AS (
  SELECT location_code, year, max(peak) AS peak_mm, min(record_date) FILTER (WHERE l = peak) AS peak_day,
         count(DISTINCT record_date) AS observed_days FROM r GROUP BY 1, 2
), e AS (
  SELECT a.location_code, a.year, count(*) AS years, count(*) FILTER (WHERE b.peak_mm >= a.peak_mm) AS exceed_years
  FROM p a JOIN p b ON a.location_code IS NOT DISTINCT FROM b.location_code GROUP BY 1, 2
)
SELECT p.*, years, exceed_years, exceed_years / (years + 1), (years + 1) / exceed_years
FROM p JOIN e ON p.location_code IS NOT DISTINCT FROM e.location_code AND p.year = e.year
"""

SEASONAL_NORMALS = """
WITH d AS (
  SELECT location_code, record_date, max(water_level_mm) AS v FROM gauge_readings
  WHERE NOT isnan(water_level_mm) AND record_date IS NOT NULL GROUP BY 1, 2
), m AS (SELECT *, max(v) OVER (PARTITION BY location_code, month(record_date), day(record_date)) AS top FROM d)
SELECT location_code, month(record_date) AS month, day(record_date) AS day, count(*) AS years, avg(v), min(v),
       quantile_cont(v, 0.1), quantile_cont(v, 0.5), quantile_cont(v, 0.9), max(v), min(year(record_date)) FILTER (WHERE v = top)
FROM m GROUP BY 1, 2, 3
"""

LIVE_STATUS = f"""
WITH pr AS ({PAGE_RECORDS}), r AS (
  SELECT station_code, record_date, water_level_mm, data_production_date FROM pr
  UNION ALL SELECT station_code, record_date, water_level_mm, data_production_date FROM gauge_readings
), d AS (
  SELECT station_code, record_date, water_level_mm AS level_mm FROM r
  WHERE station_code IS NOT NULL AND record_date IS NOT NULL AND water_level_mm IS NOT NULL AND NOT isnan(water_level_mm)
  QUALIFY row_number() OVER (PARTITION BY station_code, record_date
    ORDER BY data_production_date DESC NULLS LAST, water_level_mm DESC) = 1
)
SELECT a.station_code, a.record_date AS latest_day, a.level_mm, a.level_mm - b.level_mm AS change_mm, a.level_mm > 6000 AS flood_alert
FROM (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY station_code ORDER BY record_date DESC) = 1) a
LEFT JOIN d b ON b.station_code = a.station_code AND b.record_date = a.record_date - 1
"""

STATION_AGREEMENT = """
WITH d AS (
  SELECT location_code, station_code, record_date, max(water_level_mm) AS mm FROM gauge_readings
  WHERE water_level_mm IS NOT NULL AND NOT isnan(water_level_mm) GROUP BY ALL
)
SELECT a.location_code, a.station_code AS station_a, b.station_code AS station_b, count(*) AS common_days,
  min(a.record_date) AS first_day, max(a.record_date) AS last_day, avg(b.mm - a.mm) AS mean_difference,
  stddev_samp(b.mm - a.mm) AS std_difference,
  CASE WHEN min(a.mm) < max(a.mm) AND min(b.mm) < max(b.mm) THEN corr(a.mm, b.mm) END AS correlation
FROM d a JOIN d b ON a.location_code = b.location_code AND a.record_date = b.record_date AND a.station_code < b.station_code
GROUP BY 1, 2, 3
"""
