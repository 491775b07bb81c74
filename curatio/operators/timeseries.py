"""Daily time-series operators: runs of flagged days, calendar gaps, dense series, interpolation.

Every window here is partitioned by a series key (station or site) *after* the data has been
reduced to at most one row per key and calendar day. A key therefore holds at most one row per
day of its span (about 46,000 days from 1900 to today), however many raw rows the table has, so
no window task grows with the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(days: DataFrame, keys: Sequence[str], day_col: str) -> DataFrame:
    """Maximal runs of consecutive calendar days per key: ``start_date``, ``end_date``, ``days``.

    Repeated (key, day) rows are collapsed first. Consecutive days share ``day - row_number``,
    the classic gaps-and-islands grouping.
    """
    keys = list(keys)
    distinct_days = days.where(F.col(day_col).isNotNull()).select(*keys, day_col).distinct()
    w = Window.partitionBy(*keys).orderBy(day_col)
    islands = distinct_days.withColumn("_island", F.date_sub(F.col(day_col), F.row_number().over(w)))
    return islands.groupBy(*keys, "_island").agg(
        F.min(day_col).alias("start_date"),
        F.max(day_col).alias("end_date"),
    ).select(
        *keys,
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
    )


def longest_runs(runs: DataFrame) -> DataFrame:
    """Every run tied for the greatest ``days`` across all keys (an equi-join on the maximum)."""
    top = runs.agg(F.max("days").alias("_max_days"))
    return runs.join(top, runs["days"] == top["_max_days"], "inner").drop("_max_days")


def missing_periods(df: DataFrame, key: str, day_col: str) -> DataFrame:
    """Years, months and days with no row inside each key's span from first to last day.

    Returns ``(key, grain, period)`` with ``period`` as ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd``.
    Present periods are distinct per key, the calendar is generated per key with ``sequence``,
    and missing ones are found with anti-joins on (key, period).
    """
    present = df.where(F.col(day_col).isNotNull()).select(key, F.col(day_col).alias("day")).distinct()
    span = present.groupBy(key).agg(F.min("day").alias("first"), F.max("day").alias("last"))

    out = []
    grains = [("day", None, "1 day", "yyyy-MM-dd"), ("month", "month", "1 month", "yyyy-MM"),
              ("year", "year", "1 year", "yyyy")]
    for grain, unit, step, fmt in grains:
        period_expr = F.trunc("day", unit) if unit else F.col("day")
        have = present.select(key, period_expr.alias("period")).distinct()
        lo = F.trunc("first", unit) if unit else F.col("first")
        hi = F.trunc("last", unit) if unit else F.col("last")
        calendar = span.select(key, F.explode(F.sequence(lo, hi, F.expr(f"interval {step}"))).alias("period"))
        gaps = calendar.join(have, [key, "period"], "left_anti")
        out.append(gaps.select(key, F.lit(grain).alias("grain"), F.date_format("period", fmt).alias("period")))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def dense_daily_max(df: DataFrame, key: str, day_col: str, value_col: str) -> DataFrame:
    """Daily maximum per key on a full calendar from 1 January of its first year to 31 December of its last.

    ``level`` is the maximum non-null, non-NaN value of the key and day, null when there is none;
    ``is_missing`` marks those days. Missing days stay null (never 0).
    """
    clean = df.where(F.col(day_col).isNotNull()).select(
        key, F.col(day_col).alias("day"), F.when(~F.isnan(value_col), F.col(value_col)).alias("_v")
    )
    daily = clean.groupBy(key, "day").agg(F.max("_v").alias("_level")).withColumnRenamed("day", "_day")
    # Each stored day brings the empty ones up to the next, so the calendar grows where its series
    # lies. Joined, it would count as small as the bounds it comes from and go whole to every executor.
    w = Window.partitionBy(key).orderBy("_day")
    first = F.when(F.lag("_day").over(w).isNull(), F.make_date(F.year("_day"), F.lit(1), F.lit(1))).otherwise(F.col("_day"))
    last = F.coalesce(F.date_sub(F.lead("_day").over(w), 1), F.make_date(F.year("_day"), F.lit(12), F.lit(31)))
    spans = daily.select(key, "_day", "_level", first.alias("_first"), last.alias("_last"))
    dense = spans.select(key, "_day", "_level", F.explode(F.sequence("_first", "_last")).alias("day")).select(
        key, "day", F.when((F.col("day") == F.col("_day")) & F.col(key).isNotNull(), F.col("_level")).alias("level")
    )
    return dense.select(
        key,
        "day",
        F.year("day").alias("year"),
        F.dayofyear("day").alias("day_of_year"),
        "level",
        F.col("level").isNull().alias("is_missing"),
    )


def interpolate_within(dense: DataFrame, keys: Sequence[str], day_col: str, value_col: str) -> DataFrame:
    """Linear interpolation of null ``value_col`` by day position within each group of ``keys``.

    Between two observed days the value lies on the straight line; before the first or after
    the last observed day it takes the nearest observed value; a group with no observation stays
    null. Observed values are kept. Groups are (station, year), so each window holds at most 366 rows.
    """
    keys = list(keys)
    obs_day = F.when(F.col(value_col).isNotNull(), F.col(day_col))
    # Both neighbours come from running frames (one ascending, one descending), which Spark
    # evaluates incrementally; a frame reaching to the end of the partition would be re-aggregated
    # for every row.
    before = Window.partitionBy(*keys).orderBy(F.col(day_col).asc()).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy(F.col(day_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    w = dense.select(
        "*",
        F.last(value_col, ignorenulls=True).over(before).alias("_pv"),
        F.last(obs_day, ignorenulls=True).over(before).alias("_pd"),
        F.last(value_col, ignorenulls=True).over(after).alias("_nv"),
        F.last(obs_day, ignorenulls=True).over(after).alias("_nd"),
    )
    span = F.datediff("_nd", "_pd")
    line = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * F.datediff(F.col(day_col), F.col("_pd")) / span
    filled = (
        F.when(F.col(value_col).isNotNull(), F.col(value_col))
        .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), F.when(span == 0, F.col("_pv")).otherwise(line))
        .otherwise(F.coalesce("_pv", "_nv"))
    )
    return w.withColumn(value_col, filled).drop("_pv", "_pd", "_nv", "_nd")
