"""Table profiling: schema, missing values, null co-occurrence, duplicates and distinct values.

Each profile is one or two passes over the table whatever its width: per-column statistics are
computed in a single aggregate, or after unpivoting every column into (column, value) pairs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark type name, table row count and non-null count."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"nn{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString().lower()).alias("data_type"), F.col(f"nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return counts.select(F.col("_rows").alias("row_count"), F.inline(entries)).select(
        "column_name", "position", "data_type", "row_count", "non_null"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column the SQL-null count and fraction, plus a ``*`` row for rows with any null."""
    cols = df.columns
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
        F.count_if(any_null).alias("_any_null"),
    )
    long = agg.unpivot(["_rows"], [*cols, "_any_null"], "column_name", "null_count")
    return long.select(
        F.when(F.col("column_name") == "_any_null", F.lit("*")).otherwise(F.col("column_name")).alias("column_name"),
        "null_count", F.try_divide(F.col("null_count").cast("double"), F.col("_rows")).alias("null_fraction")
    )


def null_correlation(df: DataFrame, min_abs: float = 0.5) -> DataFrame:
    """Pairs of columns whose null indicators correlate above ``min_abs`` in absolute value.

    Rows are first reduced to their distinct null patterns (a partial aggregation; a table has
    at most a few hundred patterns in practice and never more than 2^k). Each pattern is then
    fanned out to the column pairs and the indicator sums are aggregated per pair, from which
    Pearson's r follows. Columns whose indicator is constant are left out (r is undefined).
    """
    cols = df.columns
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, correlation double")
    patterns = df.groupBy(F.array(*[F.col(c).isNull().cast("long") for c in cols]).alias("ind")).agg(
        F.count(F.lit(1)).alias("w")
    )
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(len(cols)), 2)])
    fanned = patterns.select("w", "ind", F.explode(pairs).alias("p")).select(
        F.col("p.i").alias("i"), F.col("p.j").alias("j"), "w",
        F.element_at("ind", F.col("p.i") + 1).alias("a"), F.element_at("ind", F.col("p.j") + 1).alias("b"),
    )
    sums = fanned.groupBy("i", "j").agg(
        F.sum("w").cast("double").alias("n"),
        F.sum(F.col("w") * F.col("a")).cast("double").alias("sa"),
        F.sum(F.col("w") * F.col("b")).cast("double").alias("sb"),
        F.sum(F.col("w") * F.col("a") * F.col("b")).cast("double").alias("sab"),
    )
    var_a = F.col("n") * F.col("sa") - F.col("sa") * F.col("sa")
    var_b = F.col("n") * F.col("sb") - F.col("sb") * F.col("sb")
    cov = F.col("n") * F.col("sab") - F.col("sa") * F.col("sb")
    names = F.array(*[F.lit(c) for c in cols])
    out = sums.where((var_a > 0) & (var_b > 0)).select(
        F.element_at(names, F.col("i") + 1).alias("column_a"),
        F.element_at(names, F.col("j") + 1).alias("column_b"),
        (cov / F.sqrt(var_a * var_b)).alias("correlation"),
    )
    return out.where(F.abs("correlation") > min_abs)


def column_duplication(df: DataFrame) -> DataFrame:
    """Per column: rows repeating an earlier value, that as a percentage, and values seen more than once.

    Null counts as a value. Every column is unpivoted to text once and counted by (column, value).
    """
    cols = df.columns
    rows = df.count()
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    counts = as_text.unpivot([], cols, "column_name", "value").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_distinct"), F.count_if(F.col("_n") > 1).alias("repeated_values")
    )
    dup = F.lit(rows) - F.col("_distinct")
    pct = F.bround(F.lit(100.0) * dup / F.lit(rows), 3) if rows else F.lit(None).cast("double")
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce(dup, F.lit(0)).cast("long").alias("duplicate_rows") if rows else F.lit(0).cast("long").alias("duplicate_rows"),
        pct.alias("duplicate_pct"),
        F.coalesce("repeated_values", F.lit(0)).alias("repeated_values"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def duplicate_counts(df: DataFrame, subsets: dict[str, list[str]]) -> DataFrame:
    """Per named key subset: surplus copies and rows inside repeated groups (nulls compare equal)."""
    parts = []
    for name, keys in subsets.items():
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(groups.agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus"),
            F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("rows_in_repeats"),
        ).select(F.lit(name).alias("subset"), "surplus", "rows_in_repeats"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def text_describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    long = df.select(*cols).unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("_n").cast("long").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("value").alias("v"))).alias("_top"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return names.join(per_col, "column_name", "left").select(
        "column_name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
        F.col("_top.v").alias("top"),
        (-F.col("_top.neg")).cast("long").alias("freq"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def value_counts(df: DataFrame, keys: list[str], dropna: bool = False, top: int | None = None) -> DataFrame:
    """Rows and share of rows per combination of ``keys``; nulls form a group unless ``dropna``.

    With ``top``, only the ``top`` most frequent combinations (ties by key) are kept; the share is
    still of all rows counted.
    """
    rows = df
    if dropna:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    total = rows.count()
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    if top is not None:
        counts = counts.orderBy(F.col("count").desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(top)
    return counts.withColumn("share", F.col("count") / F.lit(total) if total else F.lit(None).cast("double"))
