"""General cleaning and combining operators: renames, column order, type coercion, sentinels,
keep-first/last deduplication, tolerant unions, top-key restriction and interval matching.

They take and return DataFrames, skip absent columns where that is the natural reading, and
compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.functions.values import (
    DECIMAL_PATTERN,
    blank_to_null,
    finite_or_null,
    is_iso_date_text,
    parse_decimal,
    trim_unicode,
)


def rename_columns(df: DataFrame, mapping: dict[str, str], skip_existing_targets: bool = False) -> DataFrame:
    """Rename ``source -> target``; absent sources are skipped, and optionally so are targets already present."""
    todo = {s: t for s, t in mapping.items() if s in df.columns and not (skip_existing_targets and t in df.columns)}
    return df.withColumnsRenamed(todo)


def invert(mapping: dict[str, str]) -> dict[str, str]:
    return {t: s for s, t in mapping.items()}


def order_columns(df: DataFrame, preferred: Sequence[str], keep_rest: bool = True,
                  constants: dict[str, object] | None = None) -> DataFrame:
    """Preferred columns first (those present), then the rest or nothing; optional constant tags."""
    if constants:
        df = df.withColumns({k: F.lit(v) for k, v in constants.items()})
    first = [c for c in preferred if c in df.columns]
    rest = [c for c in df.columns if c not in first] if keep_rest else []
    return df.select(*first, *rest)


def coerce_dates(df: DataFrame, columns: Iterable[str], formats: Sequence[str] = (),
                 to_day: bool = False) -> DataFrame:
    """Parse text columns as timestamps (ISO forms, then each of ``formats``); bad values become null."""
    out = {}
    for c in columns:
        if c not in df.columns:
            continue
        tries = [F.try_to_timestamp(F.col(c))] + [F.try_to_timestamp(F.col(c), F.lit(f)) for f in formats]
        parsed = F.coalesce(*tries)
        out[c] = parsed.cast("date") if to_day else parsed
    return df.withColumns(out)


def coerce_numbers(df: DataFrame, columns: Iterable[str], as_int: bool = False, fill: float | None = None) -> DataFrame:
    """Parse numbers from text or numeric columns; bad values and NaN become null (or ``fill``)."""
    out = {}
    for c in columns:
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType
        v = parse_decimal(c) if isinstance(dtype, T.StringType) else F.col(c).cast("double")
        v = finite_or_null(v)
        if fill is not None:
            v = F.coalesce(v, F.lit(float(fill)))
        out[c] = v.try_cast("int") if as_int else v
    return df.withColumns(out)


def infer_types(df: DataFrame) -> DataFrame:
    """Give each text column a date or double type when *all* its non-blank values parse as one.

    One aggregate counts failures for every text column; only columns with none are converted.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text:
        return df
    checks = []
    for c in text:
        present = ~F.coalesce(trim_unicode(c) == F.lit(""), F.lit(True))
        checks += [
            F.count_if(present).alias(f"{c}__n"),
            F.count_if(present & ~is_iso_date_text(c)).alias(f"{c}__nd"),
            F.count_if(present & ~trim_unicode(c).rlike(DECIMAL_PATTERN)).alias(f"{c}__nn"),
        ]
    row = df.agg(*checks).first()
    out = {}
    for c in text:
        if row[f"{c}__n"] and row[f"{c}__nd"] == 0:
            out[c] = F.try_to_timestamp(trim_unicode(c), F.lit("yyyy-MM-dd")).cast("date")
        elif row[f"{c}__n"] and row[f"{c}__nn"] == 0:
            out[c] = parse_decimal(c)
    return df.withColumns(out)


def split_on_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows complete in ``columns`` (all columns by default) and the rows that would be dropped."""
    cols = list(df.columns) if columns is None else list(columns)
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete), df.where(~complete)


def normalize_sentinels(df: DataFrame, columns: Iterable[str], sentinels=("", "-"), fill=None) -> DataFrame:
    """Trim text, turn sentinels into null, non-finite numbers into null, optionally fill nulls."""
    out = {}
    for c in columns:
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType
        v = blank_to_null(c, sentinels) if isinstance(dtype, T.StringType) else (
            finite_or_null(c) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.col(c))
        out[c] = F.coalesce(v, F.lit(fill)) if fill is not None else v
    return df.withColumns(out)


def dedup_keep(df: DataFrame, keys: Sequence[str], order: Sequence[Column], keep: str = "last") -> DataFrame:
    """One row per key (nulls equal), the first or last by an explicit ``order``.

    An aggregate with ``min_by``/``max_by`` over a struct of the whole row, so duplicates of a hot
    key are collapsed map-side instead of being sorted in one window task.
    """
    payload = [c for c in df.columns if c not in keys]
    pick = F.max_by if keep == "last" else F.min_by
    chosen = df.groupBy(*keys).agg(pick(F.struct(*payload), F.struct(*order)).alias("_row"))
    return chosen.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def union_sources(frames: dict[str, DataFrame], tag_col: str | None = "source") -> DataFrame:
    """Bag union by column name, absent columns as null, each frame tagged with its name."""
    out = None
    for name, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(name)) if tag_col else frame
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources given")
    return out


def restrict_to_top_keys(df: DataFrame, key: str, n: int, weight: str | None = None) -> DataFrame:
    """Rows of the ``n`` most frequent (or heaviest) keys; ties by key. The key list is bounded by ``n``."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    top = df.groupBy(key).agg(agg.alias("_w")).orderBy(F.col("_w").desc(), F.col(key).asc()).limit(n)
    return df.join(F.broadcast(top.select(key)), key, "left_semi")


def rows_in_intervals(rows: DataFrame, intervals: DataFrame, day_col: str, start_col: str = "start_date",
                      end_col: str = "end_date", group_col: str | None = None) -> DataFrame:
    """Rows whose day lies in a closed interval (of their group, when ``group_col`` is given).

    Intervals are expanded to their days and matched with an equi-join, so a group with many
    intervals does not turn into a per-group cross product.
    """
    keys = [group_col] if group_col else []
    days = intervals.select(*keys, F.explode(F.sequence(start_col, end_col)).alias(day_col)).distinct()
    return rows.join(days, [*keys, day_col], "left_semi")


def sample_rows(df: DataFrame, n: int, seed: int = 42, group_cols: Sequence[str] = ()) -> DataFrame:
    """A repeatable sample of ``n`` rows overall, or of ``n`` rows per group.

    Rows are ranked by a seeded hash of their contents (ties broken by the contents), so the draw
    depends only on the data, never on partitioning; per group it is a top-n that Spark limits
    before the shuffle.
    """
    cols = [F.col(c) for c in df.columns]
    key = F.xxhash64(F.lit(seed), *cols)
    order = [key] + [c.asc_nulls_first() for c in cols]
    if not group_cols:
        return df.orderBy(*order).limit(n)
    from pyspark.sql import Window

    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
