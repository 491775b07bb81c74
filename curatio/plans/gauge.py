"""Jobs over the daily river-gauge history and the landed pages of the gauge API.

Tables: ``gauge_readings`` (stored history, one row per station and day as last exported, with
repeats, revisions, NaN levels and French labels), ``gauge_pages`` (raw API responses of the
weekly fetch runs) and ``gauge_stations`` (site, priority and opening dates per station).

A level above 6000 mm is a flood alert. Sites are ``location_code``; several stations of one
site can report the same day. Each public function takes ``(spark, folder)`` and returns a
``DataFrame``; the ``*_of`` helpers hold the logic over DataFrames so they compose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.functions.labels import map_gauge_labels
from curatio.functions.values import nan_to_null, shortest_decimal_text
from curatio.operators import stats, timeseries
from curatio.operators.ranking import global_positions
from curatio.sources.gauge_pages import READING_COLUMNS, page_records, page_report
from curatio.sources.tables import read_table

FLOOD_THRESHOLD_MM = 6000.0
FIRST_DAY = dt.date(1900, 1, 1)
DEFAULT_AS_OF = dt.date(2026, 3, 9)

EXPORT_COLUMNS = [
    "location_code",
    "station_code",
    "record_date",
    "water_level_mm",
    "flood_alert",
    "data_production_date",
    "validation_status_code",
    "validation_status",
    "production_method_code",
    "production_method",
    "quality_code",
    "quality_assessment",
    "longitude",
    "latitude",
    "measure_code",
]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gauge_readings")


def level(df: DataFrame) -> DataFrame:
    """The history with NaN levels turned into null."""
    return df.withColumn("water_level_mm", nan_to_null("water_level_mm"))


def flood_flag(c, threshold: float = FLOOD_THRESHOLD_MM):
    """Strictly above ``threshold``; a null or NaN level gives false."""
    return F.coalesce(nan_to_null(c) > F.lit(threshold), F.lit(False))


def alert_rows(df: DataFrame, threshold: float = FLOOD_THRESHOLD_MM) -> DataFrame:
    """Rows flagged as alerts with a known day.

    The plain comparison ``level > threshold`` goes first because it reaches the Parquet scan and
    skips row groups whose maximum is below the threshold (alerts are rare); the exact rule then
    removes NaN levels, which compare above every number.
    """
    return df.where(
        (F.col("water_level_mm") > F.lit(threshold)) & F.col("record_date").isNotNull() & flood_flag("water_level_mm", threshold)
    )


# ---------------------------------------------------------------- ingestion and refresh


def page_records_of(pages: DataFrame) -> DataFrame:
    return page_records(pages)


def gauge_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reading rows from every record of every good landed page, keyed by (page_id, record_pos)."""
    return page_records_of(read_table(spark, folder, "gauge_pages"))


def gauge_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages by outcome (parsed, error status, malformed body) with their record counts."""
    return page_report(read_table(spark, folder, "gauge_pages"))


def update_start_of(history: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whether a refresh is due and from which day: one whole-table row (station null) plus one per station."""
    last_day = F.date_sub(F.lit(as_of), 1)

    def decide(frame: DataFrame) -> DataFrame:
        return frame.select(
            "station_code",
            "last_date",
            (F.col("last_date").isNull() | (F.col("last_date") < last_day)).alias("update_needed"),
            F.when(F.col("last_date").isNull(), F.lit(FIRST_DAY))
            .when(F.col("last_date") < last_day, F.date_add("last_date", 1))
            .alias("start_date"),
        )

    whole = history.agg(F.max("record_date").alias("last_date")).select(
        F.lit(None).cast("string").alias("station_code"), "last_date"
    )
    per_station = history.groupBy("station_code").agg(F.max("record_date").alias("last_date"))
    return decide(whole.unionByName(per_station))


def gauge_update_start(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Whether a refresh is due and from which day, for the whole table and for each station."""
    return update_start_of(readings(spark, folder), as_of)


def new_rows_of(records: DataFrame, history: DataFrame) -> DataFrame:
    """Incoming rows whose (station, day, level) is absent from the history, compared null-safely.

    NaN counts as null. Repeats inside the incoming rows survive, and a revised level for a
    stored day is a new row. Only stored rows of stations and days that come in are compared, so
    a week's records do not shuffle the whole history.
    """
    incoming = records.select(F.col("station_code").alias("_in_s"), F.col("record_date").alias("_in_d")).distinct()
    stored = history.select(
        F.col("station_code").alias("_s"), F.col("record_date").alias("_d"), nan_to_null("water_level_mm").alias("_l")
    ).join(incoming, F.col("_s").eqNullSafe(F.col("_in_s")) & F.col("_d").eqNullSafe(F.col("_in_d")), "left_semi")
    cond = (
        F.col("station_code").eqNullSafe(F.col("_s"))
        & F.col("record_date").eqNullSafe(F.col("_d"))
        & nan_to_null("water_level_mm").eqNullSafe(F.col("_l"))
    )
    return records.join(stored, cond, "left_anti")


def gauge_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed page records whose (station, day, level) is not stored yet, compared null-safely."""
    return new_rows_of(gauge_page_records(spark, folder), readings(spark, folder))


def postprocess(df: DataFrame, threshold: float = FLOOD_THRESHOLD_MM) -> DataFrame:
    """Export form: NaN levels to null, English labels, the flood flag, and the export column order."""
    out = map_gauge_labels(level(df)).withColumn("flood_alert", flood_flag("water_level_mm", threshold))
    return out.select(*EXPORT_COLUMNS)


def first_landed_per_key(records: DataFrame) -> DataFrame:
    """One record per (station, day, level), the earliest landed (fetched_at, page_id, record_pos).

    An aggregate with ``min_by`` rather than a window, so a hot key is reduced map-side.
    """
    keyed = records.withColumn("_lvl", nan_to_null("water_level_mm"))
    order = F.struct("fetched_at", "page_id", "record_pos")
    picked = keyed.groupBy("station_code", "record_date", "_lvl").agg(
        F.min_by(F.struct(*READING_COLUMNS), order).alias("_r")
    )
    return picked.select("_r.*")


def append_refresh_of(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored rows plus new page records (first landed per key), all in export form."""
    records = page_records(pages, keep=("fetched_at",))
    fresh = first_landed_per_key(new_rows_of(records, history))
    return postprocess(history.select(*READING_COLUMNS).unionByName(fresh.select(*READING_COLUMNS)))


def gauge_append_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly append refresh as a DataFrame (see :func:`run_append_refresh` for the written run)."""
    return append_refresh_of(readings(spark, folder), read_table(spark, folder, "gauge_pages"))


def run_append_refresh(spark: SparkSession, history_path: str, pages_path: str, out_dir: str,
                       as_of: dt.date = DEFAULT_AS_OF) -> dict:
    """Run the append refresh end to end and write a new version under ``out_dir``.

    Steps: compute the update start; parse the landed pages with the explicit record schema;
    keep unseen (station, day, level) records; when none is new, write nothing and report it.
    Otherwise write the merged history sorted by station and day as Parquet and headered UTF-8
    CSV into ``out_dir`` (which must differ from the input) and the coverage manifest beside it.
    """
    from curatio.sources.files import write_csv, write_json_row, write_parquet

    if out_dir.rstrip("/") == history_path.rstrip("/"):
        raise ValueError("the refresh never writes over its input")
    history = spark.read.parquet(history_path)
    pages = spark.read.parquet(pages_path)
    start = update_start_of(history, as_of).where(F.col("station_code").isNull()).first()
    records = page_records(pages, keep=("fetched_at",))
    fresh = first_landed_per_key(new_rows_of(records, history))
    new_count = fresh.count()
    report = {"update_needed": bool(start["update_needed"]), "start_date": start["start_date"], "new_rows": new_count}
    if new_count == 0:
        report["written"] = False
        return report
    merged = postprocess(history.select(*READING_COLUMNS).unionByName(fresh.select(*READING_COLUMNS)))
    ordered = merged.orderBy("station_code", "record_date")
    write_parquet(ordered, f"{out_dir}/history.parquet")
    write_csv(ordered, f"{out_dir}/history.csv")
    write_json_row(coverage_manifest_of(merged), f"{out_dir}/metadata.json")
    report["written"] = True
    return report


def coverage_manifest_of(history: DataFrame) -> DataFrame:
    """One row: first and last day as ``yyyy-MM-dd`` (or ``unknown``), row and station counts."""
    return history.agg(
        F.coalesce(F.date_format(F.min("record_date"), "yyyy-MM-dd"), F.lit("unknown")).alias("coverage_start"),
        F.coalesce(F.date_format(F.max("record_date"), "yyyy-MM-dd"), F.lit("unknown")).alias("coverage_end"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("station_code").alias("station_count"),
    )


def gauge_coverage_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stored day, row and station counts: the coverage line of the published metadata."""
    return coverage_manifest_of(readings(spark, folder))


# ---------------------------------------------------------------- row-level transforms


def gauge_label_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The history with its three label columns translated from French to English."""
    return map_gauge_labels(readings(spark, folder))


def gauge_flood_flag(spark: SparkSession, folder: str, threshold: float = FLOOD_THRESHOLD_MM) -> DataFrame:
    """Each stored reading with its level (NaN as null) and whether it is above the flood threshold."""
    return readings(spark, folder).select(
        "station_code",
        "record_date",
        nan_to_null("water_level_mm").alias("water_level_mm"),
        flood_flag("water_level_mm", threshold).alias("flood_alert"),
    )


def gauge_record_key(spark: SparkSession, folder: str) -> DataFrame:
    """``station_yyyy-MM-dd_level`` display keys; null when a part is missing."""
    df = readings(spark, folder)
    key = F.concat_ws(
        "_", "station_code", F.date_format("record_date", "yyyy-MM-dd"), shortest_decimal_text("water_level_mm")
    )
    complete = F.col("station_code").isNotNull() & F.col("record_date").isNotNull() & F.col(
        "water_level_mm"
    ).isNotNull() & ~F.isnan("water_level_mm")
    return df.select("station_code", "record_date", "water_level_mm", F.when(complete, key).alias("record_key"))


def preferred_source_of(history: DataFrame, stations: DataFrame) -> DataFrame:
    """One reading per (site, day) from the preferred station.

    The station with the lowest priority wins (unlisted stations after all listed ones, then the
    smaller code); among its rows the latest production date, then the greater level (null and
    NaN last). Written as one aggregation with ``min_by`` over an ordering struct, so the choice
    is reduced map-side instead of in a window.
    """
    prio = stations.select("station_code", F.col("priority").alias("_prio"))
    rows = history.where(F.col("record_date").isNotNull() & F.col("location_code").isNotNull()).join(
        prio, "station_code", "left"
    )
    lvl = nan_to_null("water_level_mm")
    order = F.struct(
        F.col("_prio").isNull().alias("a"),
        F.col("_prio").alias("b"),
        F.col("station_code").alias("c"),
        (-F.unix_micros("data_production_date")).alias("d"),
        lvl.isNull().alias("e"),
        (-lvl).alias("f"),
    )
    return rows.groupBy("location_code", "record_date").agg(
        F.min_by(F.struct(F.col("station_code").alias("s"), lvl.alias("l")), order).alias("_p"),
        F.count_distinct("station_code").cast("int").alias("station_count"),
    ).select(
        "location_code",
        "record_date",
        F.col("_p.s").alias("station_code"),
        F.col("_p.l").alias("water_level_mm"),
        "station_count",
    )


def gauge_preferred_source(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per site and day, from the preferred station, with how many stations reported."""
    return preferred_source_of(readings(spark, folder), read_table(spark, folder, "gauge_stations"))


# ---------------------------------------------------------------- profiles and reports


def gauge_top_levels(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` highest readings, plus every further reading tied at the overall maximum.

    Candidates are the rows at or above the ``n``-th highest level (found with a per-partition
    top-n). The two-phase global ordering ranks them, so that massive ties at the top never
    gather in one place.
    """
    df = level(readings(spark, folder)).where(F.col("water_level_mm").isNotNull())
    order = [F.col("water_level_mm").desc(), F.col("station_code").asc(), F.col("record_date").asc()]
    cutoff = df.orderBy(*order).limit(n).agg(F.min("water_level_mm").alias("c"), F.max("water_level_mm").alias("m"))
    row = cutoff.first()
    columns = ["rank", "station_code", "record_date", "water_level_mm", "at_max"]
    if row["c"] is None:
        return df.select(F.lit(0).alias("rank"), "station_code", "record_date", "water_level_mm",
                         F.lit(True).alias("at_max")).limit(0)
    lo, top = row["c"], row["m"]
    candidates = df.where(F.col("water_level_mm") >= F.lit(lo)).select("station_code", "record_date", "water_level_mm")
    at_max = F.col("water_level_mm") == F.lit(top)
    ranked = global_positions(candidates, order, position_col="rank", split_copies=True)
    return ranked.where((F.col("rank") <= n) | at_max).select(
        F.col("rank").cast("int"), "station_code", "record_date", "water_level_mm", at_max.alias("at_max"))


def distinct_profile_of(df: DataFrame, max_listed: int = 10) -> DataFrame:
    """Per column: distinct values with and without null, and the values of low-cardinality columns.

    All columns are unpivoted into (column, value as text) once and reduced to distinct pairs.
    Only the first ``max_listed`` values of a column ever reach one task (a per-column top-k that
    Spark limits before the shuffle), so a high-cardinality column is never collected.
    """
    cols = df.columns
    pos = {c: i for i, c in enumerate(cols)}
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    # -0.0 and 0.0 are one value; NaN stays a value of its own.
    as_value = {c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c in floating else F.col(c) for c in cols}
    as_text = df.select(*[as_value[c].cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value").distinct()
    counts = long.groupBy("column_name").agg(
        F.count("value").alias("distinct_non_null"),
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_with_null"),
    )
    firsts = (
        long.where(F.col("value").isNotNull())
        .withColumn("_rn", F.row_number().over(Window.partitionBy("column_name").orderBy("value")))
        .where(F.col("_rn") <= max_listed)
        .groupBy("column_name")
        .agg(F.array_sort(F.collect_list("value")).alias("_vals"))
    )
    order_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(pos[c]))])
    return (
        counts.join(firsts, "column_name", "left")
        .select(
            "column_name",
            "distinct_with_null",
            "distinct_non_null",
            F.when(F.col("distinct_with_null") < max_listed, F.coalesce("_vals", F.array().cast("array<string>"))).alias(
                "value_list"
            ),
            order_map[F.col("column_name")].alias("_pos"),
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def gauge_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct counts of every history column (with and without null) and the values of small columns."""
    return distinct_profile_of(readings(spark, folder))


def gauge_level_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of levels per station, plus an all-rows row."""
    df = level(readings(spark, folder))
    v = F.col("water_level_mm")
    out = df.rollup("station_code").agg(*stats.describe_aggs(v), F.grouping_id().alias("_g"))
    return out.select(
        F.when(F.col("_g") == 0, F.col("station_code")).alias("station_code"),
        "n", "mean", "std", "min", "p25", "p50", "p75", "max",
    )


def validation_report_of(df: DataFrame, threshold: float = FLOOD_THRESHOLD_MM) -> DataFrame:
    """Post-refresh checks as (metric, key, value) rows; two grouped aggregates and one global one."""
    lv = nan_to_null("water_level_mm")
    cols = df.columns
    glob = df.agg(
        F.count(F.lit(1)).cast("double").alias("row_count"),
        F.lit(float(len(cols))).alias("column_count"),
        *[
            F.count_if((lv if c == "water_level_mm" else F.col(c)).isNull()).cast("double").alias(f"null::{c}")
            for c in cols
        ],
        F.avg(lv).alias("level_mean"),
        F.min(lv).cast("double").alias("level_min"),
        F.max(lv).cast("double").alias("level_max"),
        F.count_if(lv > F.lit(threshold)).cast("double").alias("alert_count"),
        F.try_divide(F.count_if(lv > F.lit(threshold)), F.count(F.lit(1))).cast("double").alias("alert_rate"),
        F.unix_date(F.min("record_date")).cast("double").alias("first_date"),
        F.unix_date(F.max("record_date")).cast("double").alias("last_date"),
    )
    metrics = [c for c in glob.columns]
    long = glob.unpivot([], metrics, "_m", "value").select(
        F.when(F.col("_m").startswith("null::"), F.lit("null_count")).otherwise(F.col("_m")).alias("metric"),
        F.when(F.col("_m").startswith("null::"), F.substring("_m", 7, 1000)).alias("key"),
        "value",
    )
    per_station = df.groupBy("station_code").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("rows_per_station").alias("metric"), F.col("station_code").alias("key"), "value"
    )
    per_status = df.groupBy("validation_status").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("status_count").alias("metric"), F.coalesce("validation_status", F.lit("null")).alias("key"), "value"
    )
    return long.unionByName(per_station).unionByName(per_status)


def gauge_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The post-refresh checks of the history as (metric, key, value) rows."""
    return validation_report_of(readings(spark, folder))


# ---------------------------------------------------------------- distributions


def gauge_level_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of all stored levels, empty bins included."""
    return stats.equal_width_histogram(readings(spark, folder), "water_level_mm", bins)


def gauge_level_normal_qq(spark: SparkSession, folder: str, m: int = 99) -> DataFrame:
    """Normal Q-Q points on a fixed probability grid, with the least-squares line through them.

    One exact ``percentile`` aggregate computes all ``m`` sample quantiles; the fit is computed
    inside that single row with array functions, so no window or join is needed.
    """
    probs = [(i - 0.5) / m for i in range(1, m + 1)]
    theo = stats.normal_quantiles(probs)
    v = level(readings(spark, folder)).where(F.col("water_level_mm").isNotNull())
    row = v.agg(F.percentile("water_level_mm", F.array(*[F.lit(p) for p in probs])).alias("q"))
    pts = row.where(F.col("q").isNotNull()).select(
        F.inline(
            F.arrays_zip(
                F.sequence(F.lit(1), F.lit(m)).alias("i"),
                F.array(*[F.lit(p) for p in probs]).alias("probability"),
                F.array(*[F.lit(t) for t in theo]).alias("theoretical"),
                F.col("q").alias("sample"),
            )
        )
    )
    # m rows only (a parameter), so one window over all points is cheap.
    every = Window.partitionBy(F.lit(1))
    return pts.select(
        "i", "probability", "theoretical", "sample",
        F.regr_slope("sample", "theoretical").over(every).alias("slope"),
        F.regr_intercept("sample", "theoretical").over(every).alias("intercept"),
    )


def gauge_level_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: centre, smallest mode, sample spread, bias-corrected skew and excess kurtosis of levels."""
    df = level(readings(spark, folder))
    return df.groupBy("station_code").agg(*stats.moment_aggs(F.col("water_level_mm")))


def gauge_level_top_tail(spark: SparkSession, folder: str, q: float = 0.99) -> DataFrame:
    """Readings at or above the ``q`` percentile of all levels, with that threshold.

    The threshold is exact (linear interpolation), from a running count over the distinct levels.
    """
    df = level(readings(spark, folder))
    (threshold,) = stats.exact_quantiles(df, "water_level_mm", [q])
    if threshold is None:
        return df.select("station_code", "record_date", "water_level_mm", F.lit(None).cast("double").alias("threshold")).limit(0)
    return df.where(F.col("water_level_mm") >= F.lit(threshold)).select(
        "station_code", "record_date", "water_level_mm", F.lit(threshold).alias("threshold")
    )


def group_z_outliers_of(df: DataFrame, z_thresh: float = 5.1, min_std: float = 1e-6) -> DataFrame:
    rows = level(df).where(F.col("record_date").isNotNull()).withColumn("_month", F.trunc("record_date", "month"))
    scored = stats.group_zscores(rows, "water_level_mm", ["location_code", "_month"], min_std)
    return scored.where(F.abs("z") > z_thresh).select(
        "location_code", "station_code", "record_date", "water_level_mm", "n", "mean", "std", "z"
    )


def gauge_group_z_outliers(spark: SparkSession, folder: str, z_thresh: float = 5.1, min_std: float = 1e-6) -> DataFrame:
    """Levels more than ``z_thresh`` sample deviations from their site's monthly mean."""
    return group_z_outliers_of(readings(spark, folder), z_thresh, min_std)


def gauge_site_z_outliers(spark: SparkSession, folder: str, z_thresh: float = 5.1, min_std: float = 1e-6) -> DataFrame:
    """Levels more than ``z_thresh`` sample deviations from their site's mean over all its stations and years."""
    scored = stats.group_zscores(level(readings(spark, folder)), "water_level_mm", ["location_code"], min_std)
    return scored.where(F.abs("z") > z_thresh).select(
        "location_code", "station_code", "record_date", "water_level_mm", "n", "mean", "std", "z")


def gauge_site_flood_return_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and year, how often the year's highest level is reached or exceeded.

    With m of a site's n yearly peaks at or above a level, its return period is (n + 1) / m years.
    ``observed_days`` tells years with few readings apart; they count all the same.
    """
    rows = level(readings(spark, folder)).where(F.col("water_level_mm").isNotNull() & F.col("record_date").isNotNull())
    first_highest = F.struct("water_level_mm", -F.unix_date("record_date"))
    peaks = rows.groupBy("location_code", F.year("record_date").alias("year")).agg(
        F.max("water_level_mm").alias("peak_mm"),
        F.max_by("record_date", first_highest).alias("peak_day"),
        F.count_distinct("record_date").alias("observed_days"),
    )
    site = Window.partitionBy("location_code")  # one row per year
    return peaks.withColumns({
        "years": F.count(F.lit(1)).over(site),
        "exceed_years": F.count(F.lit(1)).over(site.orderBy(F.col("peak_mm").desc())),  # equal peaks included
    }).withColumns({
        "exceedance_probability": F.col("exceed_years") / (F.col("years") + 1),
        "return_period_years": (F.col("years") + 1) / F.col("exceed_years"),
    })


def gauge_seasonal_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Usual and extreme levels of each site for every calendar day, over all its years.

    A site's level on a day is the highest of its stations. The statistics of a calendar day hold
    one value per year; ``record_year`` is the first year that reached the highest.
    """
    rows = level(readings(spark, folder)).where(F.col("water_level_mm").isNotNull() & F.col("record_date").isNotNull())
    daily = rows.groupBy("location_code", "record_date").agg(F.max("water_level_mm").alias("_v"))
    year = F.year("record_date")
    return daily.groupBy(
        "location_code", F.month("record_date").alias("month"), F.dayofmonth("record_date").alias("day")).agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("_v").alias("mean_level"),
        F.min("_v").alias("min_level"),
        *[F.percentile("_v", q).alias(name) for name, q in (("p10", 0.1), ("median", 0.5), ("p90", 0.9))],
        F.max("_v").alias("max_level"),
        F.max_by(year, F.struct("_v", -year)).alias("record_year"),
    )


QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def gauge_level_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per-station percentiles from a bounded-memory sketch (rank error at most n / accuracy)."""
    df = level(readings(spark, folder))
    return stats.approx_quantiles(df, "water_level_mm", ["station_code"], QUANTILE_PROBS, accuracy)


# ---------------------------------------------------------------- time series


def gauge_missing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Years, months and days with no reading inside each site's observed span."""
    return timeseries.missing_periods(readings(spark, folder), "location_code", "record_date")


def alert_episodes_of(df: DataFrame, threshold: float = FLOOD_THRESHOLD_MM) -> DataFrame:
    alerts = alert_rows(df, threshold)
    return timeseries.consecutive_runs(alerts, ["location_code"], "record_date")


def gauge_alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive alert days per site."""
    return alert_episodes_of(readings(spark, folder))


def gauge_longest_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert episode, at any site, tied for the greatest length."""
    return timeseries.longest_runs(alert_episodes_of(readings(spark, folder)))


def gauge_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: alert rows and their level statistics (population std), and the longest run."""
    df = level(readings(spark, folder))
    alert_level = F.when(flood_flag("water_level_mm"), F.col("water_level_mm"))
    summary = df.groupBy("location_code").agg(
        F.count(alert_level).alias("alert_count"),
        F.avg(alert_level).alias("mean"),
        F.percentile(alert_level, 0.5).alias("median"),
        F.min(alert_level).alias("min"),
        F.max(alert_level).alias("max"),
        F.stddev_pop(alert_level).alias("std"),
    )
    runs = alert_episodes_of(df).groupBy("location_code").agg(F.max("days").alias("longest_run"))
    return summary.join(runs, "location_code", "left").select(
        "location_code", "alert_count", "mean", "median", "min", "max", "std",
        F.coalesce("longest_run", F.lit(0)).cast("int").alias("longest_run"),
    )


def gauge_alert_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Alert readings per calendar month with the month's name and rank: when floods happen."""
    df = alert_rows(readings(spark, folder))
    by_month = df.groupBy(F.month("record_date").alias("month")).agg(
        F.count(F.lit(1)).alias("alerts"), F.min("record_date").alias("_d")
    )
    return by_month.select(
        "month",
        F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMMM").alias("month_name"),
        "alerts",
        F.row_number().over(Window.orderBy(F.col("alerts").desc(), F.col("month").asc())).alias("rank"),
    )


def gauge_series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: first and last day, rows, distinct days and days with a level."""
    df = readings(spark, folder)
    lvl_day = F.when(nan_to_null("water_level_mm").isNotNull(), F.col("record_date"))
    return df.groupBy("station_code").agg(
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("record_date").alias("distinct_days"),
        F.count_distinct(lvl_day).alias("level_days"),
    )


def gauge_monthly_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean level and number of levels per station and calendar month."""
    df = level(readings(spark, folder)).where(F.col("record_date").isNotNull())
    return df.groupBy("station_code", F.trunc("record_date", "month").alias("month")).agg(
        F.avg("water_level_mm").alias("mean_level"), F.count("water_level_mm").alias("readings")
    )


def dense_series_of(df: DataFrame) -> DataFrame:
    return timeseries.dense_daily_max(df, "station_code", "record_date", "water_level_mm")


def gauge_dense_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily maximum per station on a full calendar of its years, missing days marked and null."""
    return dense_series_of(readings(spark, folder))


def gauge_interpolated_series(spark: SparkSession, folder: str) -> DataFrame:
    """The dense daily series with missing days filled linearly within each station and year."""
    dense = dense_series_of(readings(spark, folder))
    filled = timeseries.interpolate_within(dense, ["station_code", "year"], "day", "level")
    return filled.select("station_code", "day", "level", "is_missing")


def yearly_values_of(df: DataFrame) -> DataFrame:
    """Observed daily maxima per station with their year."""
    return dense_series_of(df).where(~F.col("is_missing")).select("station_code", "year", "day", "level")


def gauge_yearly_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and year: days, peak and sample spread; calmest and most variable years ranked."""
    daily = yearly_values_of(readings(spark, folder))
    per_year = daily.groupBy("station_code", "year").agg(
        F.count("level").alias("days"), F.max("level").alias("max_level"), F.stddev_samp("level").alias("std")
    )
    has = F.col("std").isNotNull()
    calm = Window.partitionBy("station_code", has).orderBy(F.col("std").asc(), F.col("year").asc())
    var = Window.partitionBy("station_code", has).orderBy(F.col("std").desc(), F.col("year").asc())
    return per_year.select(
        "station_code", "year", "days", "max_level", "std",
        F.when(has, F.row_number().over(calm)).alias("calm_rank"),
        F.when(has, F.row_number().over(var)).alias("variable_rank"),
    )


def gauge_stable_years(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Per station, the ``n`` years of lowest population spread, with extremes, their first days and median."""
    daily = yearly_values_of(readings(spark, folder))
    per_year = daily.groupBy("station_code", "year").agg(
        F.count("level").alias("_n"),
        F.stddev_pop("level").alias("std_pop"),
        F.min(F.struct("level", "day")).alias("_lo"),
        F.min(F.struct((-F.col("level")).alias("neg"), F.col("day"))).alias("_hi"),
        F.percentile("level", 0.5).alias("median_level"),
    ).where(F.col("_n") >= 2)
    w = Window.partitionBy("station_code").orderBy(F.col("std_pop").asc(), F.col("year").asc())
    return per_year.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "station_code", "rank", "year", "std_pop",
        F.col("_lo.level").alias("min_level"), F.col("_lo.day").alias("min_day"),
        (-F.col("_hi.neg")).alias("max_level"), F.col("_hi.day").alias("max_day"),
        "median_level",
    )


def gauge_yearly_histograms(spark: SparkSession, folder: str, bins: int = 80) -> DataFrame:
    """Per site and year, counts of daily maxima in ``bins`` equal-width bins over the site's whole range."""
    df = level(readings(spark, folder)).where(F.col("record_date").isNotNull())
    daily = df.groupBy("location_code", "record_date").agg(F.max("water_level_mm").alias("v")).where(
        F.col("v").isNotNull()
    )
    rng = daily.groupBy("location_code").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = daily.join(rng, "location_code").select(
        "location_code",
        F.year("record_date").alias("year"),
        stats.bin_index(F.col("v"), F.col("lo"), width, bins).alias("bin"),
    )
    return binned.groupBy("location_code", "year", "bin").agg(F.count(F.lit(1)).alias("count"))


def gauge_outliers_in_alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score outliers whose day lies inside an alert episode of their site.

    Episodes are expanded to their days (one row per alert day, so bounded by the calendar)
    and matched with an equi-join on (site, day) instead of a range join per site.
    """
    df = readings(spark, folder)
    outliers = group_z_outliers_of(df)
    episodes = alert_episodes_of(df)
    days = episodes.select(
        "location_code", "start_date", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("record_date")
    )
    return outliers.join(days, ["location_code", "record_date"], "inner").select(
        "location_code", "station_code", "record_date", "water_level_mm", "z", "start_date", "end_date"
    )


# ---------------------------------------------------------------- refresh audits


def gauge_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Station days stored with more than one distinct level, from the first and the latest production.

    ``versions`` counts distinct non-null levels of the day; ``first_level`` is the level of the
    earliest production date (ties: the smaller level) and ``last_level`` that of the latest (ties:
    the greater level).
    One aggregation per (station, day), reduced map-side.
    """
    df = level(readings(spark, folder)).where(F.col("record_date").isNotNull() & F.col("water_level_mm").isNotNull())
    agg = df.groupBy("station_code", "record_date").agg(
        F.count_distinct("water_level_mm").alias("versions"),
        F.min(F.struct("data_production_date", "water_level_mm")).alias("_first"),
        F.max(F.struct("data_production_date", "water_level_mm")).alias("_last"),
    )
    return agg.where(F.col("versions") > 1).select(
        "station_code", "record_date", "versions",
        F.col("_first.water_level_mm").alias("first_level"), F.col("_first.data_production_date").alias("first_produced"),
        F.col("_last.water_level_mm").alias("last_level"), F.col("_last.data_production_date").alias("last_produced"),
    )


def gauge_station_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: its last stored day, its site's last stored day, and how many days it lags behind.

    A lagging station loses days when a refresh starts from the site's (or table's) last day.
    """
    df = readings(spark, folder).where(F.col("record_date").isNotNull())
    per_station = df.groupBy("location_code", "station_code").agg(F.max("record_date").alias("last_date"))
    per_site = per_station.groupBy("location_code").agg(F.max("last_date").alias("site_last_date"))
    return per_station.join(per_site, "location_code").select(
        "location_code", "station_code", "last_date", "site_last_date",
        F.datediff("site_last_date", "last_date").alias("lag_days"),
    )


def gauge_year_day_matrix(spark: SparkSession, folder: str, years: list[int] | None = None) -> DataFrame:
    """Per station and year, the daily maxima as 366 slots by day of year (null when missing), with
    the year's minimum and maximum; newest years first. The data of a year-by-day chart.

    ``years`` selects years; naming a year that no station has is an error. Each (station, year)
    group holds at most 366 values, so collecting its slots into one array is bounded.
    """
    dense = dense_series_of(readings(spark, folder))
    if years:
        present = {r["year"] for r in dense.select("year").distinct().collect()}  # one row per calendar year
        unknown = sorted(set(years) - present)
        if unknown:
            raise ValueError(f"unknown years: {unknown}")
        dense = dense.where(F.col("year").isin(*years))
    per = dense.groupBy("station_code", "year").agg(
        F.map_from_entries(F.collect_list(F.struct("day_of_year", "level"))).alias("_m"),
        F.min("level").alias("min_level"),
        F.max("level").alias("max_level"),
    )
    slots = F.transform(F.sequence(F.lit(1), F.lit(366)), lambda d: F.try_element_at(F.col("_m"), d))
    return per.select("station_code", "year", slots.alias("levels"), "min_level", "max_level").orderBy(
        F.col("station_code").asc(), F.col("year").desc())


def gauge_station_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How well two stations of a site agree on the days that both report, to judge whether one can stand in for the other.

    Each station first becomes one row per day, so repeated readings cost nothing, and days meet by
    equality of site and day. Differences are the second station's level minus the first one's.
    """
    days = level(readings(spark, folder)).where("water_level_mm IS NOT NULL").groupBy("location_code", "station_code", "record_date").agg(
        F.max("water_level_mm").alias("mm")
    )
    first = days.select("location_code", "record_date", F.col("station_code").alias("station_a"), F.col("mm").alias("a"))
    second = days.select("location_code", "record_date", F.col("station_code").alias("station_b"), F.col("mm").alias("b"))
    both = first.join(second, ["location_code", "record_date"]).where("station_a < station_b")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return both.groupBy("location_code", "station_a", "station_b").agg(
        F.count(F.lit(1)).alias("common_days"),
        F.min("record_date").alias("first_day"),
        F.max("record_date").alias("last_day"),
        F.avg(F.col("b") - F.col("a")).alias("mean_difference"),
        F.stddev_samp(F.col("b") - F.col("a")).alias("std_difference"),
        F.when(varied, F.corr("a", "b")).alias("correlation"),
    )
