"""Distribution statistics: exact percentiles, moments, equal-width bins, z-scores, density.

Conventions: percentiles are exact and interpolate linearly between order statistics (position
``q * (n - 1)``), like pandas; deviations say whether they are sample or population; NaN is
turned into null before any statistic. Spark's ``percentile`` aggregates a value-to-count map
with partial aggregation, so its memory follows the number of *distinct* values of a group,
not its rows. :func:`approx_quantiles` is the bounded-memory alternative for huge groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.operators.ranking import global_positions


def first_row(df: DataFrame):
    """Collect the single row of a global aggregate (a bounded, one-row result)."""
    return df.collect()[0]


def sample_skew(g1: Column, n: Column) -> Column:
    """Bias-corrected sample skewness G1 from the population skewness ``g1``."""
    return g1 * F.sqrt(n * (n - 1)) / (n - 2)


def sample_excess_kurtosis(g2: Column, n: Column) -> Column:
    """Bias-corrected excess kurtosis from the population excess kurtosis ``g2``."""
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def bin_index(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """0-based equal-width bin of ``value`` over ``[lo, lo + bins * width]``; the top edge joins the last bin.

    The first guess ``floor((v - lo) / w)`` is corrected by one step when rounding put the value
    on the wrong side of an edge computed as ``lo + k * w``, so membership follows the edges exactly.
    """
    guess = F.floor((value - lo) / width).cast("int")
    fixed = (
        F.when(value < lo + guess * width, guess - 1)
        .when(value >= lo + (guess + 1) * width, guess + 1)
        .otherwise(guess)
    )
    return F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))


def equal_width_histogram(values: DataFrame, value_col: str, bins: int) -> DataFrame:
    """``bin, lower, upper, count`` over ``bins`` equal-width bins of the non-null values, empty bins included.

    The bounds are one global aggregate (a one-row result); counting is a partial aggregation
    over the bin index, so only ``bins`` rows are ever shuffled per partition.
    """
    v = values.select(F.col(value_col).alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = first_row(v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    spark = values.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count long")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    width = (hi - lo) / bins
    counts = v.groupBy(bin_index(F.col("v"), F.lit(lo), F.lit(width), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def describe_aggs(v: Column) -> list[Column]:
    """n, mean, sample std, min, quartiles and max of a numeric column (nulls ignored)."""
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("p25"),
        F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"),
        F.max(v).alias("max"),
    ]


def moment_aggs(v: Column) -> list[Column]:
    """n, mean, median, smallest mode, sample std, bias-corrected skew and excess kurtosis."""
    n = F.count(v)
    std = F.stddev_samp(v)
    var_pop = F.var_pop(v)
    return [
        n.alias("n"),
        F.avg(v).alias("mean"),
        F.percentile(v, 0.5).alias("median"),
        F.mode(v, True).alias("mode"),
        std.alias("std"),
        F.when((n >= 3) & (var_pop > 0), sample_skew(F.skewness(v), n)).alias("skew"),
        F.when((n >= 4) & (var_pop > 0), sample_excess_kurtosis(F.kurtosis(v), n)).alias("kurtosis"),
    ]


def group_zscores(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    min_std: float = 1e-6,
) -> DataFrame:
    """Adds ``n`` (rows of the group, nulls included), ``mean``, ``std`` (sample) and ``z``.

    Groups qualify when ``n > 1`` and ``std >= min_std``; elsewhere ``z`` is null. The statistics
    are an aggregate joined back on the group keys (partial aggregation, then an equi-join that
    adaptive execution can split when one group is hot), not a window that would hold a whole
    group in one task.
    """
    stats = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value_col).alias("mean"), F.stddev_samp(value_col).alias("std")
    )
    joined = df.join(stats, list(group_cols), "inner")
    ok = (F.col("n") > 1) & (F.col("std") >= min_std) & F.col(value_col).isNotNull()
    return joined.withColumn("z", F.when(ok, (F.col(value_col) - F.col("mean")) / F.col("std")))


def approx_quantiles(df: DataFrame, value_col: str, group_cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group, ``probability, n, value`` from a bounded-memory quantile sketch.

    The rank of each returned value is within ``n / accuracy`` of ``q * n``.
    """
    arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n"), F.percentile_approx(value_col, arr, accuracy).alias("_vals")
    )
    return agg.select(
        *group_cols,
        F.inline(F.arrays_zip(arr.alias("probability"), F.col("_vals").alias("value"))),
        "n",
    ).select(*group_cols, "probability", "n", "value")


def normal_quantiles(probs: Sequence[float]) -> list[float]:
    """Standard normal quantiles of fixed probabilities (parameters, not data)."""
    from statistics import NormalDist

    nd = NormalDist()
    return [nd.inv_cdf(p) for p in probs]


def box_summary(counted: DataFrame, group: str, value: str, tolerance: float = 0.0) -> DataFrame:
    """Quartiles, whiskers and outliers of ``value`` per ``group``, from distinct values counted in ``held``.

    Whiskers are the least and greatest value within 1.5 interquartile ranges of the quartiles
    (``tolerance`` widens that range against rounding). A null group is a group of its own. Only
    counted values are joined, so a group with most of the rows is no larger than any other.
    """
    quartiles = counted.groupBy(F.col(group).alias("_group")).agg(
        F.sum("held").alias("n"),
        *[F.percentile(value, q, F.col("held")).alias(name) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))],
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    reach = 1.5 * F.col("iqr") + tolerance
    inside = F.col(value).between(F.col("q1") - reach, F.col("q3") + reach)
    return counted.join(quartiles, F.col(group).eqNullSafe(F.col("_group"))).groupBy(
        F.col("_group").alias(group), "n", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(inside, F.col(value))).alias("lower_whisker"),
        F.max(F.when(inside, F.col(value))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("held"))), F.lit(0)).alias("outliers"),
    )


def chi2_sf(x: float, dof: int) -> float | None:
    """Upper tail of the chi-square distribution (regularised upper incomplete gamma)."""
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return None
    return gamma_q(dof / 2.0, x / 2.0)


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x) by series or continued fraction."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    b = x + 1 - a
    c = 1.0 / 1e-300
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - gln) * h


def beta_inc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by its continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - beta_inc(b, a, 1 - x)
    f, c, d = 1.0, 1.0, 0.0
    for i in range(0, 10000):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = (m * (b - m) * x) / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = 1e-300 if abs(d) < 1e-300 else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = 1e-300 if abs(c) < 1e-300 else c
        cd = c * d
        f *= cd
        if abs(1.0 - cd) < 1e-15:
            break
    return front * (f - 1.0) / a


def student_t_two_sided(t: float, dof: float) -> float | None:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    if t is None or dof is None or dof <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return beta_inc(dof / 2.0, 0.5, dof / (dof + t * t))


def group_summary(df: DataFrame, keys: Sequence[str], value_col: str, include_empty: bool = False) -> DataFrame:
    """Count, sum, mean, median, min, max and sample deviation of ``value_col`` by ``keys``.

    With ``include_empty``, every combination of the keys' observed values is listed, empty ones
    with count 0 and null statistics; the combinations come from the distinct values of each key,
    so the grid is as large as the product of their cardinalities (meant for a few categories).
    """
    v = F.col(value_col)
    stats_ = df.groupBy(*keys).agg(
        F.count(v).alias("count"), F.sum(v).alias("sum"), F.avg(v).alias("mean"), F.percentile(v, 0.5).alias("median"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.stddev_samp(v).alias("std"),
    )
    if not include_empty or len(keys) < 2:
        return stats_
    grid = df.select(keys[0]).distinct()
    for k in keys[1:]:
        values = [r[0] for r in df.select(k).distinct().collect()]  # a category's values, bounded by design
        grid = grid.withColumn(k, F.explode(F.array(*[F.lit(x) for x in values])))
    cond = None
    for k in keys:
        c = grid[k].eqNullSafe(stats_[k])
        cond = c if cond is None else cond & c
    out = grid.join(stats_, cond, "left").select(*[grid[k] for k in keys], *[stats_[c] for c in stats_.columns if c not in keys])
    return out.withColumn("count", F.coalesce("count", F.lit(0)))


def exact_quantiles(values: DataFrame, col: str, qs: Sequence[float | Fraction]) -> list[float | None]:
    """The ``qs`` percentiles of non-null, non-NaN ``col`` with linear interpolation.

    Values are counted first, then one running total over the sorted distinct values finds every
    rank that is needed: no value but these few reaches the driver, however many there are.
    """
    counted = (
        values.select(F.col(col).cast("double").alias("value")).where(F.col("value").isNotNull() & ~F.isnan("value"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("held"))
    )
    running = global_positions(counted, [F.col("value").asc()], sum_cols=["held"])
    total = running.agg(F.sum("held")).first()[0]
    if not total:
        return [None] * len(qs)
    places = [Fraction(str(q)) * (total - 1) for q in qs]  # no rounding: 0.1 is one tenth
    ranks = sorted({r for p in places for r in (math.floor(p), math.ceil(p))})
    holds = F.filter(F.array(*[F.lit(r).cast("long") for r in ranks]), lambda r: (r < F.col("cum_held")) & (r >= F.col("cum_held") - F.col("held")))
    at = {r: row["value"] for row in running.select("value", holds.alias("ranks")).where(F.size("ranks") > 0).collect() for r in row["ranks"]}
    return [at[math.floor(p)] + (at[math.ceil(p)] - at[math.floor(p)]) * float(p - math.floor(p)) for p in places]


def group_density(df: DataFrame, group: str, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``group``, at ``points`` places between its least and greatest value.

    Each group has its own bandwidth, the sample standard deviation times n^(-1/5). Equal values are
    counted first, so the work depends on distinct values. Groups of one row or one value have no curve.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_held"))
    width = F.stddev_samp(value) * F.pow(F.count(value), F.lit(-0.2))
    groups = df.groupBy(group).agg(F.count(value).alias("_n"), width.alias("_h"), F.min(value).alias("_lo"), F.max(value).alias("_hi")).where("_n > 1 AND _h > 0")
    at = F.col("_lo") + F.col("grid_index") * (F.col("_hi") - F.col("_lo")) / (points - 1)
    grid = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index")).withColumn("x", at.cast("double"))
    kernel = F.exp(-F.pow((F.col("x") - F.col(value)) / F.col("_h"), F.lit(2)) / 2)
    return grid.join(counts, group).groupBy(group, "grid_index", "x").agg(
        (F.sum(F.col("_held") * kernel) / F.first(F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density")
    )
