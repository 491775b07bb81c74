"""Jobs over the yearly library-loans dataset and the raw records fetched for missing years.

Tables: ``library_loans`` (one row per item, branch and year as last exported), ``loan_fetches``
(raw API records, all text, with shifted fields and mis-decoded accents) and
``loan_availability`` (what the API answered when each media type and year was probed).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.functions.loans import (
    API_FIELDS,
    AUDIENCE_CODES,
    FIELD_NAMES,
    audience_code,
    fix_mojibake,
    needs_repair,
    repaired_fields,
    trimmed_fields,
)
from curatio.functions.text import spelling_key
from curatio.functions.values import is_blank, is_decimal_text, is_iso_date_text, parse_whole_number, trim_unicode
from curatio.operators import profile
from curatio.operators.ranking import global_positions, top_k, top_k_per_group
from curatio.operators.stats import box_summary, exact_quantiles, first_row
from curatio.session import stored as stored_once
from curatio.sources.loan_pages import complete_records, page_outcomes, request_status
from curatio.sources.tables import read_table

FIRST_DATA_YEAR = 2011
LOANS_COLUMNS = ["year", "nb_loans", "title", "author", "publisher", "classification", "library",
                 "spine_label", "audience", "media_subtype", "media_type"]
MEDIA_TYPES = ["imprimes", "films", "cds"]
KEY_COLUMNS = ["year", "title", "author", "media_type", "nb_loans"]


def loans(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "library_loans")


def known_author(c="author"):
    """Authors that are not null, blank or the ``-`` placeholder."""
    t = trim_unicode(c)
    return F.col(c).isNotNull() & (t != F.lit("")) & (t != F.lit("-"))


# ---------------------------------------------------------------- planning, cleaning, refresh


def missing_years_of(stored: DataFrame, availability: DataFrame, first_year: int = FIRST_DATA_YEAR) -> DataFrame:
    """Per media type, the unbroken run of available years right after its latest stored year.

    The latest stored year is one grouped aggregate; the run is found among the probed years
    (a table that does not grow with the data) as the years where ``year - row_number`` stays
    equal to the latest stored year.
    """
    latest = stored.groupBy("media_type").agg(F.max("year").alias("_last"))
    types = stored.select("media_type").union(availability.select("media_type")).distinct()
    base = types.join(latest, "media_type", "left").select(
        "media_type", F.coalesce("_last", F.lit(first_year - 1)).alias("_last")
    )
    ok = availability.where(F.col("probe_status") == "ok").select("media_type", "year").distinct()
    after = ok.join(base, "media_type").where(F.col("year") > F.col("_last"))
    w = Window.partitionBy("media_type").orderBy("year")
    run = after.withColumn("_rn", F.row_number().over(w)).where(F.col("year") - F.col("_rn") == F.col("_last"))
    return run.select("media_type", F.col("year").cast("int").alias("year"))


def loans_missing_years(spark: SparkSession, folder: str) -> DataFrame:
    """The refresh plan: per media type, the run of available years right after the latest stored one."""
    return missing_years_of(loans(spark, folder), read_table(spark, folder, "loan_availability"))


def fetch_clean_of(fetches: DataFrame) -> DataFrame:
    """Repair shifted fields, drop records without a whole year and count, fix accents, type and rename."""
    cols = [F.col(c) for c in API_FIELDS]
    staged = fetches.withColumns(trimmed_fields(cols))
    fields, repaired = repaired_fields(cols)
    flagged = staged.select("record_id", "media_type", fields.alias("_f"), repaired.alias("repaired"))
    fixed = flagged.select(
        "record_id", "media_type", *[F.col("_f")[i].alias(c) for i, c in enumerate(API_FIELDS)], "repaired")
    typed = fixed.withColumns({"_year": parse_whole_number("annee"), "_count": parse_whole_number("nbre_de_prets")})
    kept = typed.where(F.col("_year").isNotNull() & F.col("_count").isNotNull())
    decoded = kept.withColumns({c: fix_mojibake(c) for c in API_FIELDS})
    return decoded.select(
        "record_id",
        F.col("_year").alias("year"),
        F.col("_count").alias("nb_loans"),
        *[F.col(api).alias(name) for api, name in zip(API_FIELDS[2:8], FIELD_NAMES[2:8])],
        audience_code("cat_1").alias("audience"),
        F.col("cat_2").alias("media_subtype"),
        "media_type",
        "repaired",
    )


def loan_fetch_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched records repaired (shifted fields), decoded (accents), typed and renamed to the loans schema."""
    return fetch_clean_of(read_table(spark, folder, "loan_fetches"))


def fetch_repair_report(fetches: DataFrame) -> DataFrame:
    """Counts of records by repair outcome: ``valid``, ``repaired`` and ``unrepairable``."""
    cols = [F.col(c) for c in API_FIELDS]
    _, repaired = repaired_fields(cols)
    outcome = F.when(repaired, "repaired").when(needs_repair(), "unrepairable").otherwise("valid")
    staged = fetches.withColumns(trimmed_fields(cols))
    return staged.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def loan_fetch_repair_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched records by repair outcome: valid as fetched, repaired, or beyond repair."""
    return fetch_repair_report(read_table(spark, folder, "loan_fetches"))


def upsert_of(stored: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Stored rows in file order, then cleaned fetched rows by ``record_id``; the last row per loan key wins.

    ``stored`` is read straight from files.

    Keys compare null-safely (grouping treats nulls as equal). The choice is a ``max_by`` over
    (source, order) in one aggregation, so a hot key is reduced before the shuffle rather than
    sorted inside a window.
    """
    # Files follow each other by name, whatever the order in which Spark reads them.
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    old = stored.select(*LOANS_COLUMNS, F.lit(0).alias("_src"), place.alias("_ord"))
    new = cleaned.select(*LOANS_COLUMNS, F.lit(1).alias("_src"), F.struct(F.lit("").alias("file"), F.col("record_id").alias("row")).alias("_ord"))
    both = old.unionByName(new)
    payload = [c for c in LOANS_COLUMNS if c not in KEY_COLUMNS]
    merged = both.groupBy(*KEY_COLUMNS).agg(
        F.max_by(F.struct(*payload), F.struct("_src", "_ord")).alias("_row")
    )
    return merged.select(*[F.col(c) if c in KEY_COLUMNS else F.col(f"_row.{c}").alias(c) for c in LOANS_COLUMNS])


def loans_upsert_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The merged loans dataset as a DataFrame (see :func:`run_upsert_refresh` for the written run).

    When the plan names no missing year, the stored rows are returned as they are.
    """
    stored = loans(spark, folder)
    if missing_years_of(stored, read_table(spark, folder, "loan_availability")).isEmpty():
        return stored.select(*LOANS_COLUMNS)
    return upsert_of(stored, loan_fetch_clean(spark, folder))


def run_upsert_refresh(spark: SparkSession, loans_path: str, fetches_path: str, availability_path: str,
                       out_dir: str) -> dict:
    """Plan missing years; when there are some, clean, merge and write a new version directory.

    Writes snappy Parquet and headered UTF-8 CSV of the merged dataset, sorted by year, media
    type and title, and the coverage manifest, all under ``out_dir`` (never the input path).
    """
    from curatio.sources.files import write_csv, write_json_row, write_parquet

    if out_dir.rstrip("/") == loans_path.rstrip("/"):
        raise ValueError("the refresh never writes over its input")
    stored = spark.read.parquet(loans_path)
    plan = missing_years_of(stored, spark.read.parquet(availability_path))
    planned = plan.count()
    if planned == 0:
        return {"planned_years": 0, "written": False}
    merged = upsert_of(stored, fetch_clean_of(spark.read.parquet(fetches_path)))
    ordered = merged.orderBy("year", "media_type", "title")
    write_parquet(ordered, f"{out_dir}/loans.parquet")
    write_csv(ordered, f"{out_dir}/loans.csv")
    write_json_row(coverage_manifest_of(merged), f"{out_dir}/metadata.json")
    return {"planned_years": planned, "written": True}


def coverage_manifest_of(df: DataFrame) -> DataFrame:
    return df.agg(
        F.coalesce(F.min("year").cast("string"), F.lit("unknown")).alias("first_year"),
        F.coalesce(F.max("year").cast("string"), F.lit("unknown")).alias("last_year"),
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("media_type")).alias("media_types"),
    )


def loans_coverage_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Year coverage of the stored dataset; the media-type list is bounded by the category count."""
    return coverage_manifest_of(loans(spark, folder))


def loan_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Type of every raw text field, checked on all of its non-blank values (not a sample)."""
    df = read_table(spark, folder, "loan_fetches").select(*API_FIELDS)
    long = df.unpivot([], API_FIELDS, "column_name", "value").where(~is_blank("value"))
    agg = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(~is_iso_date_text("value")).alias("_not_date"),
        F.count_if(~is_decimal_text("value")).alias("_not_num"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(API_FIELDS)], "column_name string, _pos int")
    return names.join(agg, "column_name", "left").select(
        "column_name",
        F.when((F.col("checked") > 0) & (F.col("_not_date") == 0), F.lit("date"))
        .when((F.col("checked") > 0) & (F.col("_not_num") == 0), F.lit("double"))
        .otherwise(F.lit("string")).alias("inferred_type"),
        F.coalesce("checked", F.lit(0)).alias("checked"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


# ---------------------------------------------------------------- profiles


def loans_null_split(spark: SparkSession, folder: str, columns=("author", "year")) -> DataFrame:
    """Every row with ``kept``: true when none of ``columns`` is null (``None`` checks all columns)."""
    df = loans(spark, folder)
    cols = list(df.columns) if columns is None else list(columns)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return df.select(*LOANS_COLUMNS, complete.alias("kept"))


def loans_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """SQL nulls per column and rows with any null; empty text and '-' count as values."""
    return profile.null_profile(loans(spark, folder))


def loans_null_map(spark: SparkSession, folder: str) -> DataFrame:
    """Null rate per year (null year its own bucket) and column, the grid of a missing-value map."""
    df = loans(spark, folder)
    others = [c for c in df.columns if c != "year"]
    per_year = df.groupBy("year").agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in others])
    return per_year.unpivot(["year"], others, "column_name", "null_rate")


def loans_column_duplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows repeating an earlier value, that share, and values seen more than once."""
    return profile.column_duplication(loans(spark, folder))


def loans_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, share of rows and loans per (media type, audience), missing values kept as a group."""
    df = loans(spark, folder)
    total = df.count()
    counts = df.groupBy("media_type", "audience").agg(
        F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("nb_loans"), F.lit(0)).cast("long").alias("loans")
    )
    return counts.select(
        "media_type", "audience", "row_count", (F.col("row_count") / F.lit(total)).alias("share"), "loans"
    )


def loans_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total loans per year (null year kept), with the mean and median of those totals on every row."""
    per_year = loans(spark, folder).groupBy("year").agg(
        F.coalesce(F.sum("nb_loans"), F.lit(0)).cast("long").alias("total_loans")
    )
    everything = Window.partitionBy(F.lit(1))  # one row per year: a few dozen rows at most
    return per_year.select(
        "year",
        "total_loans",
        F.avg("total_loans").over(everything).alias("mean_of_totals"),
        F.percentile("total_loans", 0.5).over(everything).alias("median_of_totals"),
    )


def loans_year_media_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Loans per year split by media type, zero-filled, with each type's share of the year."""
    df = loans(spark, folder).where(F.col("year").isNotNull())
    sums = df.groupBy("year").agg(
        *[F.coalesce(F.sum(F.when(F.col("media_type") == m, F.col("nb_loans"))), F.lit(0)).cast("long").alias(m)
          for m in MEDIA_TYPES]
    )
    total = sum(F.col(m) for m in MEDIA_TYPES)
    return sums.select("year", *MEDIA_TYPES, *[F.try_divide(F.col(m), total).alias(f"share_{m}") for m in MEDIA_TYPES])


def loans_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each of the dataset card's column rules, counted in one pass."""
    df = loans(spark, folder)
    rules = {
        "year_required": F.col("year").isNull(),
        "year_range": F.col("year").isNotNull() & ~F.col("year").between(2011, 2026),
        "loans_non_negative": F.col("nb_loans") < 0,
        "title_required": is_blank("title"),
        "audience_allowed": F.col("audience").isNotNull() & ~F.col("audience").isin(*AUDIENCE_CODES),
        "library_pattern": F.col("library").isNotNull() & ~F.col("library").rlike(r"\A[A-Z]+\z"),
        "media_type_allowed": ~F.coalesce(F.col("media_type").isin(*MEDIA_TYPES), F.lit(False)),
    }
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return counts.unpivot([], list(rules), "rule", "violations")


def loan_year_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Which loan years the source offers, by the latest probe (a page of one record) per media type and year.

    ``ok`` when it reports records, ``empty`` when it answers without any, ``error`` when the request
    failed or its answer is no JSON object, so that a failed probe never reads as an empty year.
    """
    answer = F.try_parse_json("body")
    total = F.try_variant_get(answer, "$.total_count", "double")
    answered = (F.col("http_status") == 200) & F.schema_of_variant(answer).startswith("OBJECT")
    no_total = F.try_variant_get(answer, "$.total_count", "string").isNull()
    status = F.when(answered & (total > 0), "ok").when(answered & ((total == 0) | no_total), "empty").otherwise("error")
    probes = read_table(spark, folder, "loan_pages").where(F.col("page_limit") == 1)
    latest = F.max_by(F.struct(status.alias("probe_status"), F.col("fetched_at").alias("probed_at")),
                      F.struct("fetched_at", "page_id"))
    return probes.groupBy("media_type", "year").agg(latest.alias("_p")).select("media_type", "year", "_p.*")


def loan_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loan records from landed API pages, of those requests that were read in full."""
    return complete_records(read_table(spark, folder, "loan_pages"))


def loan_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every request of landed loan pages: records expected and landed, and whether it is complete."""
    return request_status(read_table(spark, folder, "loan_pages"))


def loan_page_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed loan pages by outcome: read, failed or malformed."""
    return page_outcomes(read_table(spark, folder, "loan_pages"))


def matched_authors(names: DataFrame) -> DataFrame:
    """Spellings of the same author in ``names`` (author, one row per use), with the preferred one.

    Names match when their letters and digits do, in order, without case and accents. The preferred
    spelling is the most used, ties to the smallest. Null names and names without a letter or digit
    are left out. Uses are counted before spellings meet, so a common author is a few rows.
    """
    uses = names.groupBy("author").agg(F.count(F.lit(1)).alias("occurrences"))
    keyed = uses.withColumn("key", spelling_key("author")).where("key != ''")
    best = keyed.groupBy("key").agg(
        F.min(F.struct((-F.col("occurrences")).alias("_minus"), "author")).alias("_best"), F.count(F.lit(1)).alias("spellings")
    )
    return keyed.join(best, "key").select("author", F.col("_best.author").alias("preferred_author"), "occurrences", "spellings")


def loans_author_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of an author in stored and newly landed loans, with the one to use for all."""
    fetched = loan_page_records(spark, folder).select(F.col("auteur").alias("author"))
    return matched_authors(loans(spark, folder).select("author").unionByName(fetched))


def release_of(stored: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored loans and the landed records of complete requests as one dataset, each author under one name.

    Rows that agree in all but ``nb_loans`` are one item: a fetched row replaces a stored one, and a
    later request an earlier one; what still ties keeps the greatest count.
    """
    # Names and rows both need the cleaned records.
    fetched = stored_once(fetch_clean_of(complete_records(pages).withColumnRenamed("request_id", "record_id")), "loan-records")
    both = stored.select(*LOANS_COLUMNS, F.lit(None).cast("long").alias("_request")).unionByName(
        fetched.select(*LOANS_COLUMNS, F.col("record_id").alias("_request"))
    )
    renamed = matched_authors(both.select("author")).where("author != preferred_author").select("author", "preferred_author")
    item = [c for c in LOANS_COLUMNS if c != "nb_loans"]
    named = both.join(renamed, "author", "left").withColumn("author", F.coalesce("preferred_author", "author"))
    # A stored row has no request, and null is the smallest.
    newest = named.groupBy(*item).agg(F.max(F.struct("_request", "nb_loans")).alias("_newest"))
    return newest.withColumn("nb_loans", F.col("_newest.nb_loans")).select(*LOANS_COLUMNS)


def loans_dataset_release(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly release as a DataFrame (see :func:`run_dataset_release` for the written run)."""
    return release_of(loans(spark, folder), read_table(spark, folder, "loan_pages"))


def run_dataset_release(spark: SparkSession, loans_path: str, pages_path: str, out_dir: str) -> dict[str, DataFrame]:
    """Writes a new version of the loans dataset under ``out_dir`` and returns the reports of the run.

    The version holds the dataset as Parquet and as CSV, both by year, media type and title, and its
    coverage manifest. It is computed once; the CSV and the manifest come from the written Parquet.
    Reports: ``incomplete`` requests with expected and landed records, ``pages`` and ``repairs`` by outcome.
    """
    from curatio.sources.files import write_csv, write_json_row, write_parquet

    if out_dir.rstrip("/") == loans_path.rstrip("/"):
        raise ValueError("the release never writes over its input")
    pages = spark.read.parquet(pages_path)
    write_parquet(release_of(spark.read.parquet(loans_path), pages).orderBy("year", "media_type", "title"), f"{out_dir}/loans.parquet")
    released = spark.read.parquet(f"{out_dir}/loans.parquet")
    write_csv(released, f"{out_dir}/loans.csv")
    write_json_row(coverage_manifest_of(released), f"{out_dir}/metadata.json")
    return {
        "incomplete": request_status(pages).where("NOT complete").drop("complete"),
        "pages": page_outcomes(pages),
        "repairs": fetch_repair_report(complete_records(pages)),
    }


# ---------------------------------------------------------------- distributions and outliers


def loans_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of loans per row, by media type (null its own group)."""
    counted = loans(spark, folder).where(F.col("nb_loans").isNotNull()).groupBy("media_type", "nb_loans").agg(
        F.count(F.lit(1)).alias("held"))
    return box_summary(counted, "media_type", "nb_loans").withColumns(
        {c: F.col(c).cast("long") for c in ("lower_whisker", "upper_whisker")})


def loans_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Loan rows outside the interquartile fences of all counts, with the fences."""
    df = loans(spark, folder)
    counts = df.select(F.col("nb_loans").cast("double").alias("v"))
    q1, q3 = exact_quantiles(counts, "v", (0.25, 0.75))
    if q1 is None:
        return df.select("year", "title", "author", "media_type", "nb_loans",
                         F.lit(None).cast("double").alias("lower_fence"),
                         F.lit(None).cast("double").alias("upper_fence")).limit(0)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    return df.where((F.col("nb_loans") < lo) | (F.col("nb_loans") > hi)).select(
        "year", "title", "author", "media_type", "nb_loans",
        F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence"),
    )


def loans_log_z_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Loan rows whose log count lies more than three population deviations from the mean."""
    df = loans(spark, folder).where(F.col("nb_loans") > 0).withColumn("_l", F.log1p("nb_loans"))
    row = first_row(df.agg(F.avg("_l").alias("m"), F.stddev_pop("_l").alias("s")))
    cols = ["year", "title", "author", "media_type", "nb_loans"]
    if row["s"] is None or row["s"] == 0:
        return df.select(*cols, F.lit(None).cast("double").alias("z")).limit(0)
    z = (F.col("_l") - F.lit(row["m"])) / F.lit(row["s"])
    return df.select(*cols, z.alias("z")).where(F.abs("z") > 3)


# ---------------------------------------------------------------- concentration


def title_totals(df: DataFrame) -> DataFrame:
    """Per title (null title an item of its own): the sum of its loans."""
    return df.groupBy("title").agg(F.coalesce(F.sum("nb_loans"), F.lit(0)).cast("long").alias("total"))


def loans_title_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Gini coefficient of loans across titles, overall (scope ``all``) and per media type.

    Positions in ascending order of totals come from the two-phase global ordering, so no task
    holds a whole scope; ties need no care because tied totals contribute the same products.
    """
    df = loans(spark, folder)
    overall = title_totals(df).withColumn("scope", F.lit("all"))
    by_type = df.where(F.col("media_type").isNotNull()).groupBy(F.col("media_type").alias("scope"), "title").agg(
        F.coalesce(F.sum("nb_loans"), F.lit(0)).cast("long").alias("total")
    )
    items = overall.unionByName(by_type)
    pos = global_positions(items, [F.col("total").asc(), F.col("title").asc_nulls_last()], ["scope"])
    agg = pos.groupBy("scope").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("total").cast("long").alias("total"),
        F.sum(F.col("position").cast("double") * F.col("total")).alias("_ix"),
    )
    n = F.col("items").cast("double")
    gini = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        2 * F.col("_ix") / (n * F.col("total")) - (n + 1) / n
    )
    return agg.select("scope", "items", "total", gini.alias("gini"))


def loans_lorenz_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative share of loans against cumulative share of titles, from (0, 0)."""
    items = title_totals(loans(spark, folder))
    row = first_row(items.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s")))
    n, s = row["n"], row["s"]
    origin = items.sparkSession.createDataFrame([(0, 0.0, 0.0)], "i long, item_share double, value_share double")
    if not n or not s:
        return origin
    pos = global_positions(items, [F.col("total").asc(), F.col("title").asc_nulls_last()], sum_cols=["total"])
    curve = pos.select(
        F.col("position").cast("long").alias("i"),
        (F.col("position") / F.lit(n)).alias("item_share"),
        (F.col("cum_total") / F.lit(s)).alias("value_share"),
    )
    return origin.unionByName(curve)


def loans_pareto_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Titles by total loans, descending, with the cumulative share of all loans and the top-1% flag."""
    items = title_totals(loans(spark, folder))
    row = first_row(items.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("s")))
    n, s = row["n"] or 0, row["s"] or 0
    top = math.ceil(0.01 * n)
    pos = global_positions(items, [F.col("total").desc(), F.col("title").asc_nulls_last()], sum_cols=["total"])
    return pos.select(
        F.col("position").cast("long").alias("rank"),
        "title",
        "total",
        (F.col("cum_total") / F.lit(s) if s else F.lit(None).cast("double")).alias("cum_share"),
        (F.col("position") <= F.lit(top)).alias("in_top_percent"),
    )


def loans_period_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, loans in the last two observed years, their change, and gain and loss ranks."""
    df = loans(spark, folder)
    years = [r["year"] for r in df.where(F.col("year").isNotNull()).select("year").distinct()
             .orderBy(F.col("year").desc()).limit(2).collect()]
    if len(years) < 2:
        return df.sparkSession.createDataFrame(
            [], "title string, prev_loans long, last_loans long, change long, rel_change double, gain_rank long, loss_rank long"
        )
    last, prev = years
    sums = df.where(F.col("year").isin(prev, last)).groupBy("title").agg(
        F.coalesce(F.sum(F.when(F.col("year") == prev, F.col("nb_loans"))), F.lit(0)).cast("long").alias("prev_loans"),
        F.coalesce(F.sum(F.when(F.col("year") == last, F.col("nb_loans"))), F.lit(0)).cast("long").alias("last_loans"),
    ).withColumn("change", F.col("last_loans") - F.col("prev_loans"))
    rel = F.when(F.col("prev_loans") == 0,
                 F.when(F.col("change") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0))).otherwise(
        F.col("change") / F.col("prev_loans"))
    sums = sums.withColumn("rel_change", rel)
    gain = global_positions(sums, [F.col("change").desc(), F.col("title").asc_nulls_last()], position_col="gain_rank")
    # The same order serves for losses: titles with equal changes keep theirs, the groups of equal changes turn round.
    tied = gain.groupBy("change").agg(F.count(F.lit(1)).alias("_tied"), (F.min("gain_rank") - 1).alias("_above"))
    loss_rank = F.lit(gain.count()) - 2 * F.col("_above") - F.col("_tied") + F.col("gain_rank")
    return gain.join(tied, "change").withColumn("loss_rank", loss_rank).select("title", "prev_loans", "last_loans", "change", "rel_change",
                       F.col("gain_rank").cast("long"), F.col("loss_rank").cast("long"))


def loans_yoy_matrix(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Year-on-year relative change of loans for the ``k`` most borrowed titles, zero-filled."""
    df = loans(spark, folder)
    totals = df.where(F.col("title").isNotNull()).groupBy("title").agg(F.sum("nb_loans").alias("_t"))
    top = totals.orderBy(F.col("_t").desc(), F.col("title").asc()).limit(k).select("title")
    years = sorted(r["year"] for r in df.where(F.col("year").isNotNull()).select("year").distinct().collect())
    grid = top.select("title", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")).alias("year"))
    sums = df.join(top, "title", "left_semi").groupBy("title", "year").agg(F.sum("nb_loans").alias("_s"))
    cells = grid.join(sums, ["title", "year"], "left").withColumn("loans", F.coalesce("_s", F.lit(0)).cast("long"))
    prev = F.lag("loans").over(Window.partitionBy("title").orderBy("year"))
    return cells.select(
        "title", "year", "loans",
        F.when(prev != 0, (F.col("loans") - prev) / prev).alias("yoy_change"),
    )


# ---------------------------------------------------------------- rankings


def loans_top_authors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most loans, leaving out unknown-author placeholders."""
    df = loans(spark, folder).where(known_author())
    sums = df.groupBy("author").agg(F.sum("nb_loans").cast("long").alias("loans"))
    return top_k(sums, [F.col("loans").desc(), F.col("author").asc()], k).select(
        F.col("rank").cast("int"), "author", "loans"
    )


def loans_top_authors_per_audience(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Within each audience, the ``k`` authors with the most loans."""
    df = loans(spark, folder).where(F.col("audience").isNotNull() & known_author())
    sums = df.groupBy("audience", "author").agg(F.sum("nb_loans").cast("long").alias("loans"))
    return top_k_per_group(sums, ["audience"], [F.col("loans").desc(), F.col("author").asc()], k).select(
        "audience", F.col("rank").cast("int"), "author", "loans"
    )


def loans_top_years_per_segment(spark: SparkSession, folder: str, audience_years: int = 10,
                                media_years: int = 8) -> DataFrame:
    """Within each audience and each media type, the years with the most loans."""
    scopes = F.array(
        F.struct(F.lit("audience").alias("scope"), F.col("audience").alias("segment")),
        F.struct(F.lit("media_type").alias("scope"), F.col("media_type").alias("segment")),
    )
    sums = loans(spark, folder).where(F.col("year").isNotNull()).select("year", "nb_loans", F.inline(scopes)).where(
        F.col("segment").isNotNull()).groupBy("scope", "segment", "year").agg(F.sum("nb_loans").cast("long").alias("loans"))
    ranked = top_k_per_group(sums, ["scope", "segment"], [F.col("loans").desc(), F.col("year").asc()],
                             max(audience_years, media_years))
    wanted = F.when(F.col("scope") == "audience", audience_years).otherwise(media_years)
    return ranked.where(F.col("rank") <= wanted).select("scope", "segment", F.col("rank").cast("int"), "year", "loans")


def loans_leaderboards(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top-k authors and titles for each year and for all years, overall and per audience and media type.

    Each row is fanned out to its (period, scope, list) cells with ``explode`` and everything is
    ranked in one aggregation and one per-cell top-k, instead of one job per cell.
    """
    df = loans(spark, folder).where(known_author())
    periods = F.array(F.col("year"), F.lit(None).cast("int"))
    scopes = F.array(
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("segment")),
        F.struct(F.lit("audience").alias("scope"), F.col("audience").alias("segment")),
        F.struct(F.lit("media_type").alias("scope"), F.col("media_type").alias("segment")),
    )
    lists = F.array(
        F.struct(F.lit("author").alias("list"), F.col("author").alias("name")),
        F.struct(F.lit("title").alias("list"), F.col("title").alias("name")),
    )
    fanned = (
        df.select(F.explode(F.array_distinct(periods)).alias("year"), F.inline(scopes), "nb_loans", "author", "title")
        .where((F.col("scope") == "all") | F.col("segment").isNotNull())
        .select("year", "scope", "segment", "nb_loans", F.inline(lists))
        .where(F.col("name").isNotNull())
    )
    sums = fanned.groupBy("year", "scope", "segment", "list", "name").agg(F.sum("nb_loans").cast("long").alias("loans"))
    ranked = top_k_per_group(sums, ["year", "scope", "segment", "list"], [F.col("loans").desc(), F.col("name").asc()], k)
    return ranked.select("year", "scope", "segment", "list", F.col("rank").cast("int"), "name", "loans")


def loans_branch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and year: rows, loans, and the branch's share of that year's loans (null year its own)."""
    df = loans(spark, folder)
    per = df.groupBy("library", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("nb_loans"), F.lit(0)).cast("long").alias("loans"))
    per_year = per.groupBy("year").agg(F.sum("loans").alias("_year_total")).withColumnRenamed("year", "_y")
    return per.join(per_year, per["year"].eqNullSafe(per_year["_y"])).select(
        "library", "year", "rows", "loans", F.try_divide(F.col("loans").cast("double"), F.col("_year_total")).alias("share"))


def loans_title_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-null title, the least-squares slope of its yearly loans over all observed years.

    Years without loans count as 0, so a title that stopped circulating trends down. The years
    are the table's distinct non-null years (one row per calendar year, so a bounded list); each
    title's zero-filled series is built with ``explode`` and fitted by least squares from exact sums.
    ``rising_rank`` orders titles by slope descending, ties by title, with the two-phase global
    ordering (no task holds every title).
    """
    df = loans(spark, folder).where(F.col("title").isNotNull() & F.col("year").isNotNull())
    years = sorted(r["year"] for r in df.select("year").distinct().collect())
    sums = df.groupBy("title", "year").agg(F.sum("nb_loans").alias("_s"))
    titles = sums.select("title").distinct()
    grid = titles.select("title", F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")).alias("year"))
    series = grid.join(sums, ["title", "year"], "left").withColumn("loans", F.coalesce("_s", F.lit(0)).cast("long"))
    fit = series.groupBy("title").agg(
        F.count(F.lit(1)).alias("years"),
        F.sum("loans").cast("long").alias("total"),
        # Least squares from integer sums: every title shares the same years, so the denominator is
        # common and slopes order exactly like the integer numerator.
        (F.count(F.lit(1)) * F.sum(F.col("year") * F.col("loans")) - F.sum("year") * F.sum("loans")).alias("_num"),
        (F.count(F.lit(1)) * F.sum(F.col("year") * F.col("year")) - F.sum("year") * F.sum("year")).alias("_den"),
    ).withColumn("slope", F.when(F.col("_den") != 0, F.col("_num").cast("double") / F.col("_den")))
    ranked = global_positions(fit, [F.col("_num").desc(), F.col("title").asc()], position_col="rising_rank")
    return ranked.select("title", "years", "total", "slope", F.col("rising_rank").cast("long"))
