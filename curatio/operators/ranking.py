"""Ordering operators: top-k, top-k per group, and running positions and sums in a global order.

A running sum over a whole table is the one ordered computation Spark cannot spread by itself:
a window without ``partitionBy`` moves every row into one task. :func:`global_positions` does it
in two phases instead: range-partition the rows into balanced slices by the sort key, total each
slice, turn the (few) slice totals into offsets, and finish with a window *inside* each slice.
Equal sort keys always land in the same slice, so ties cannot straddle a boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.session import checkpoint_dir


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: Sequence[bool] | None = None) -> DataFrame:
    """Multi-key sort with mixed directions, nulls last in every direction."""
    ascending = list(ascending) if ascending is not None else [True] * len(keys)
    return df.orderBy(*[F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last() for k, a in zip(keys, ascending)])


def head_tail(df: DataFrame, keys: Sequence[str], n: int) -> tuple[DataFrame, DataFrame]:
    """The first and the last ``n`` rows by ascending ``keys`` (two per-partition top-n's, no full sort).

    The tail is returned in descending order, last row first.
    """
    head = df.orderBy(*[F.col(k).asc() for k in keys]).limit(n)
    tail = df.orderBy(*[F.col(k).desc() for k in keys]).limit(n)
    return head, tail


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (a per-partition top-k, then a merge)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; Spark plans a partial per-group limit before the shuffle."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _slices(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    position_col: str = "position",
    slices: int | None = None,
    split_copies: bool = False,
) -> DataFrame:
    """Adds a 1-based ``position_col`` in ``order`` (within ``partition_cols``) and ``cum_<c>`` running sums.

    The range-partitioned slices are checkpointed to the shared checkpoint folder so that slice
    numbers stay fixed if a task is retried; everything after that is ordinary partitioned work.
    With ``split_copies``, rows with identical sort keys are told apart by a row id so that
    copies can land in different slices (their relative order is then arbitrary).
    """
    checkpoint_dir(df.sparkSession)
    partition_cols = list(partition_cols)
    n = slices or _slices(df)
    if split_copies:
        # Identical sort keys cannot be split by range; a row id makes every key unique, so even a
        # group of copies holding a large share of the rows spreads over several slices.
        df = df.withColumn("_copy", F.monotonically_increasing_id())
        order = [*order, F.col("_copy").asc()]
    ranged = (
        df.repartitionByRange(n, *[F.col(c) for c in partition_cols], *order)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_slice", *partition_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(c).alias(f"_sum_{c}") for c in sum_cols]
    )
    before = Window.partitionBy(*partition_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_slice",
        *partition_cols,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    joined = ranged.join(offsets, ["_slice", *partition_cols], "inner")
    local = Window.partitionBy("_slice", *partition_cols).orderBy(*order)
    running = local.rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *[c for c in df.columns if c != "_copy"],
        (F.row_number().over(local) + F.col("_off_cnt")).alias(position_col),
        *[(F.sum(c).over(running) + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols],
    )
