"""Jobs over the rare-word lexicon: quality checks, distributions, word features and meaning clusters.

Table: ``lexicon_entries`` with ``word``, ``gender`` (m or f, but also dirty variants),
``base_form`` (lemma), ``phonological_transcription``, ``frequency_index`` and ``definitions``
(pipe-separated senses in French).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.functions import words as W
from curatio.functions.values import finite_or_null, is_blank, trim_unicode
from curatio.operators import profile, semantic
from curatio.operators.neighbour_map import neighbour_map
from curatio.operators.ranking import top_k, top_k_per_group
from curatio.operators.stats import box_summary, chi2_sf, exact_quantiles, first_row, group_density, student_t_two_sided
from curatio.session import checkpoint_dir
from curatio.sources.tables import read_table

LEXICON_COLUMNS = ["word", "gender", "base_form", "phonological_transcription", "frequency_index", "definitions"]
TEXT_COLUMNS = ["word", "gender", "base_form", "phonological_transcription", "definitions"]
GENDERS = ["m", "f"]
# From the least frequent on.
RARITY_CLASSES = ["very rare", "rare", "scarce", "uncommon"]

# Common French function words, the default stop list for definition tokens.
FRENCH_STOP_WORDS = [
    "a", "à", "au", "aux", "avec", "ce", "ces", "cet", "cette", "dans", "de", "des", "du", "elle", "en", "et",
    "eux", "il", "ils", "je", "la", "le", "les", "leur", "leurs", "lui", "ma", "mais", "me", "même", "mes",
    "moi", "mon", "ne", "nos", "notre", "nous", "on", "ou", "où", "par", "pas", "pour", "qu", "que", "qui",
    "sa", "se", "ses", "son", "sur", "ta", "te", "tes", "toi", "ton", "tu", "un", "une", "vos", "votre",
    "vous", "est", "sont", "été", "être", "avoir", "fait", "dont", "d", "l", "c", "j", "m", "n", "s", "t", "y",
]


def entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon_entries")


def with_features(df: DataFrame) -> DataFrame:
    """Numeric features per entry, nulls kept: word length, senses, frequency, definition length."""
    return df.select(
        "*",
        F.char_length("word").cast("int").alias("word_length"),
        F.when(F.col("definitions").isNotNull(), W.sense_count("definitions")).alias("senses"),
        finite_or_null("frequency_index").alias("_freq"),
        F.char_length("definitions").cast("int").alias("definition_chars"),
    )


# ---------------------------------------------------------------- cleaning and quality


def lexicon_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Text trimmed of Unicode white space, empty and ``-`` to null; non-finite frequencies to null."""
    df = entries(spark, folder)
    fixed = {c: F.when(trim_unicode(c).isin("", "-"), F.lit(None)).otherwise(trim_unicode(c)) for c in TEXT_COLUMNS}
    fixed["frequency_index"] = finite_or_null("frequency_index")
    return df.withColumns(fixed).select(*LEXICON_COLUMNS)


def lexicon_sample_rows(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` rows: the smallest seeded hashes of the row contents.

    Equal rows are interchangeable, so the draw depends only on the table's contents, never on
    its partitioning; it is a per-partition top-n followed by a merge.
    """
    df = entries(spark, folder)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in LEXICON_COLUMNS])
    order = [key] + [F.col(c).asc_nulls_first() for c in LEXICON_COLUMNS]
    return df.orderBy(*order).limit(n).select(*LEXICON_COLUMNS)


def lexicon_duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus copies and rows in repeated groups, for whole rows and by word."""
    df = entries(spark, folder)
    return profile.duplicate_counts(df, {"row": df.columns, "word": ["word"]})


def lexicon_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Words that occur in more than one row, with their number of occurrences."""
    df = entries(spark, folder).where(F.col("word").isNotNull())
    return df.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def lexicon_text_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column: count, distinct count, most frequent value and its frequency."""
    return profile.text_describe(entries(spark, folder), TEXT_COLUMNS)


def lexicon_quality_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-violation counts and presence percentages as (metric, value) rows, from one aggregate."""
    df = entries(spark, folder)
    present = {c: ~is_blank(c) for c in TEXT_COLUMNS}
    f = F.col("frequency_index")
    present["frequency_index"] = f.isNotNull() & ~F.isnan(f)
    valid_gender = F.coalesce(F.col("gender").isin(*GENDERS), F.lit(False))
    all_rules = present["word"] & valid_gender & F.coalesce(f.between(0, 1) & ~F.isnan(f), F.lit(False)) & present[
        "definitions"]
    base_ok = F.col("base_form").isNotNull() & (F.col("base_form") != "")
    mismatch = base_ok & (F.lower("base_form") != F.lower("word"))
    rows = F.count(F.lit(1))
    pct = lambda cond: F.try_divide(F.lit(100.0) * F.count_if(cond), rows)
    agg = df.agg(
        F.count_if(is_blank("word")).cast("double").alias("empty_words"),
        (rows - F.count_distinct("word")).cast("double").alias("repeated_words"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).cast("double").alias("lemma_mismatch"),
        F.count_if(F.coalesce(F.col("word").rlike(r"[^\p{L}\-' ]"), F.lit(False))).cast("double").alias("non_alphabetic"),
        *[pct(present[c]).alias(f"pct_present_{c}") for c in LEXICON_COLUMNS],
        pct(valid_gender).alias("pct_valid_gender"),
        pct(all_rules).alias("pct_all_rules"),
    )
    return agg.unpivot([], agg.columns, "metric", "value")


# ---------------------------------------------------------------- distributions and tests


def lexicon_variants_per_lemma(spark: SparkSession, folder: str) -> DataFrame:
    """How many distinct words share a lemma, as a distribution, and how often a word differs from it."""
    df = entries(spark, folder).where(
        F.col("base_form").isNotNull() & (F.col("base_form") != "") & F.col("word").isNotNull()
    )
    share = first_row(df.agg(F.avg((F.col("word") != F.col("base_form")).cast("double")).alias("s")))["s"]
    per_lemma = df.groupBy("base_form").agg(F.count_distinct("word").alias("variants"))
    return per_lemma.groupBy("variants").agg(F.count(F.lit(1)).alias("lemma_count")).withColumn(
        "differ_share", F.lit(share).cast("double")
    )


def lexicon_gender_sense_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Gender against a capped sense count (0, 1, 2, 3+), with row shares."""
    df = entries(spark, folder).where(F.col("gender").isNotNull())
    cells = df.groupBy("gender", W.sense_bucket("definitions").alias("sense_bucket")).agg(F.count(F.lit(1)).alias("n"))
    per_gender = Window.partitionBy("gender")  # at most four buckets per gender
    return cells.withColumn("row_share", F.col("n") / F.sum("n").over(per_gender))


def lexicon_frequency_bins(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width, right-closed bins of the frequency index (the first also holds the minimum)."""
    v = entries(spark, folder).select(finite_or_null("frequency_index").alias("v")).where(F.col("v").isNotNull())
    row = first_row(v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")))
    spark = v.sparkSession
    if not row["n"]:
        return spark.createDataFrame([], "bin int, lower double, upper double, count long, percentage double")
    lo, hi, n = float(row["lo"]), float(row["hi"]), row["n"]
    w = (hi - lo) / bins
    edge = lambda k: F.lit(lo) + k * F.lit(w)
    guess = F.ceil((F.col("v") - F.lit(lo)) / F.lit(w)).cast("int") if w > 0 else F.lit(1)
    fixed = F.when(F.col("v") <= edge(guess - 1), guess - 1).when(F.col("v") > edge(guess), guess + 1).otherwise(guess)
    b = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)) if w > 0 else F.lit(1)
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.lit(100.0) * F.coalesce("count", F.lit(0)) / F.lit(n)).alias("percentage"),
    )


def rarity_classes(df: DataFrame) -> tuple[Column, list[tuple[int, str, float, float]], int]:
    """Class number of a frequency ``v``, the classes with their bounds, and the number of rows in ``df``.

    The four classes have equal widths between the least and the greatest ``v``; without rows there are none.
    """
    ends = first_row(df.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")))
    lo, hi = (ends["lo"], ends["hi"]) if ends["n"] else (0.0, 0.0)
    edges = [lo + k * (hi - lo) / 4 for k in range(4)] + [hi]
    classes = [(i, name, edges[i], edges[i + 1]) for i, name in enumerate(RARITY_CLASSES)] if ends["n"] else []
    return sum((F.col("v") >= e).cast("int") for e in edges[1:4]), classes, ends["n"]


def lexicon_senses_by_rarity(spark: SparkSession, folder: str) -> DataFrame:
    """Four named classes of equal width over the frequency index, with a box summary of ln(1 + senses) for each."""
    df = entries(spark, folder).select(finite_or_null("frequency_index").alias("v"), F.log1p(W.sense_count("definitions")).alias("y"))
    df = df.where(F.col("v").isNotNull())
    at, classes, n = rarity_classes(df)
    boxes = box_summary(df.groupBy(at.alias("class"), "y").agg(F.count(F.lit(1)).alias("held")), "class", "y", 1e-9)
    entries_ = F.coalesce("n", F.lit(0))
    return spark.createDataFrame(classes, "class int, rarity string, lower double, upper double").join(boxes, "class", "left").select(
        "rarity", "lower", "upper", entries_.alias("entries"), (100.0 * entries_ / F.lit(n or None)).alias("percentage"),
        "q1", "median", "q3", "lower_whisker", "upper_whisker", F.coalesce("outliers", F.lit(0)).alias("outliers"))


def lexicon_sense_density_by_rarity(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """How the number of senses spreads within each rarity class: one density curve per class."""
    df = entries(spark, folder).select(finite_or_null("frequency_index").alias("v"), W.sense_count("definitions").alias("senses"))
    df = df.where(F.col("v").isNotNull())
    at, classes, _ = rarity_classes(df)
    curves = group_density(df.select(at.alias("class"), "senses"), "class", "senses", points)
    return curves.join(F.broadcast(spark.createDataFrame(classes, "class int, rarity string, lower double, upper double")), "class").select(
        "rarity", "grid_index", "x", "density"
    )


def lexicon_frequency_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency quintiles by gender, with each gender's share in them.

    Words without a frequency count as the rarest. Equal frequencies always share a quintile, so
    there are fewer than five where one value fills several.
    """
    df = entries(spark, folder).select(F.coalesce("gender", F.lit("UNKNOWN")).alias("gender"),
                                       finite_or_null("frequency_index").alias("v"))
    least = first_row(df.agg(F.min("v").alias("least")))["least"]
    df = df.withColumn("v", F.coalesce("v", F.lit(None if least is None else least - 1.0).cast("double")))
    edges = sorted({e for e in exact_quantiles(df, "v", [Fraction(k, 5) for k in range(6)]) if e is not None})
    bounds = [(i + 1, *b) for i, b in enumerate(zip(edges, edges[1:]))] or [(1, e, e) for e in edges]
    at = sum(((F.col("v") > e).cast("int") for e in edges[1:-1]), F.lit(1))
    counts = df.groupBy(at.alias("quintile"), "gender").agg(F.count(F.lit(1)).alias("entries"))
    per_gender = Window.partitionBy("gender")  # at most five rows
    return counts.withColumn("gender_share", F.col("entries") / F.sum("entries").over(per_gender)).join(
        F.broadcast(spark.createDataFrame(bounds, "quintile int, lower double, upper double")), "quintile").select(
        "quintile", "gender", "lower", "upper", "entries", "gender_share")


def lexicon_rarest_words(spark: SparkSession, folder: str, q: float = 0.1) -> DataFrame:
    """Entries at or below the ``q`` percentile of the frequency index, ties at the cutoff included."""
    df = entries(spark, folder).withColumn("_v", finite_or_null("frequency_index"))
    (cutoff,) = exact_quantiles(df, "_v", [q])
    cutoff = F.lit(cutoff).cast("double")
    return df.where(F.col("_v") <= cutoff).select("word", "gender", "frequency_index", "definitions", cutoff.alias("cutoff"))


def length_quartile_edges(lengths: DataFrame) -> list[float]:
    """Distinct 0/25/50/75/100 percentiles of ``length`` (linear interpolation)."""
    q = first_row(lengths.agg(F.percentile("length", F.array(*[F.lit(p) for p in (0.0, 0.25, 0.5, 0.75, 1.0)])).alias("q")))["q"]
    return sorted(set(q)) if q else []


def quartile_bin(edges: list[float]):
    """Bin index 1..m of a length over left-closed bins between distinct edges (last bin closed)."""
    if len(edges) <= 1:
        return F.lit(1)
    inner = F.array(*[F.lit(e) for e in edges[:-1]])
    return F.size(F.filter(inner, lambda e: e <= F.col("length")))


def lexicon_length_quartile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Word-length bins between the length quartiles (left-closed, equal edges merged), with counts."""
    lengths = entries(spark, folder).where(F.col("word").isNotNull()).select(F.char_length("word").alias("length"))
    edges = length_quartile_edges(lengths)
    spark = lengths.sparkSession
    if not edges:
        return spark.createDataFrame([], "bin int, lower double, upper double, count long")
    bounds = [(i + 1, edges[i], edges[i + 1]) for i in range(len(edges) - 1)] or [(1, edges[0], edges[0])]
    grid = spark.createDataFrame(bounds, "bin int, lower double, upper double")
    counts = lengths.groupBy(quartile_bin(edges).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).alias("count"))


def lexicon_gender_length_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of length-quartile bin against gender (Yates-corrected at one degree of freedom).

    The contingency table (at most 4 x 2 cells) is the only thing collected; the statistic and
    its p-value are computed from it.
    """
    df = entries(spark, folder).where(F.col("gender").isin(*GENDERS) & F.col("word").isNotNull()).select(
        "gender", F.char_length("word").alias("length"))
    edges = length_quartile_edges(df)
    cells = {(r["bin"], r["gender"]): r["n"] for r in
             df.groupBy(quartile_bin(edges).alias("bin"), "gender").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "n long, statistic double, dof int, p_value double"
    bins_ = sorted({b for b, _ in cells})
    genders = sorted({g for _, g in cells})
    n = sum(cells.values())
    if not n:
        return spark.createDataFrame([(0, None, None, None)], schema)
    dof = (len(bins_) - 1) * (len(genders) - 1)
    row_t = {b: sum(cells.get((b, g), 0) for g in genders) for b in bins_}
    col_t = {g: sum(cells.get((b, g), 0) for b in bins_) for g in genders}
    c = 0.5 if dof == 1 else 0.0
    stat = 0.0
    for b in bins_:
        for g in genders:
            e = row_t[b] * col_t[g] / n
            o = cells.get((b, g), 0)
            stat += max(abs(o - e) - c, 0.0) ** 2 / e if e > 0 else 0.0
    p = chi2_sf(stat, dof) if dof > 0 else None
    return spark.createDataFrame([(n, stat if dof > 0 else None, dof, p)], schema)


def lexicon_frequency_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a fixed grid, Scott-style bandwidth ``s * n^(-1/5)``.

    Values are reduced to (value, multiplicity) first; each distinct value then contributes to
    every grid point, and the contributions are summed per grid point with partial aggregation.
    """
    v = entries(spark, folder).select(finite_or_null("frequency_index").alias("v")).where(F.col("v").isNotNull())
    row = first_row(v.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"),
                          F.max("v").alias("hi")))
    schema = "grid_index int, x double, density double"
    if not row["n"] or row["n"] < 2 or not row["s"]:
        return spark.createDataFrame([], schema)
    n, s, lo, hi = row["n"], row["s"], row["lo"], row["hi"]
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    grid = F.array(*[F.struct(F.lit(g).alias("g"), F.lit(lo + g * step).alias("x")) for g in range(points)])
    distinct = v.groupBy("v").agg(F.count(F.lit(1)).alias("m"))
    contrib = distinct.select("v", "m", F.inline(grid)).select(
        F.col("g").alias("grid_index"), "x",
        (F.col("m") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / F.lit(2 * h * h))).alias("k"),
    )
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    return contrib.groupBy("grid_index", "x").agg((F.sum("k") * F.lit(norm)).alias("density"))


def lexicon_multi_feature_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Distance of each entry from typical entries: root of summed squared sample z-scores."""
    df = entries(spark, folder).select(
        "word",
        F.coalesce(F.char_length("word"), F.lit(0)).cast("int").alias("word_length"),
        W.sense_count("definitions").alias("senses"),
        F.coalesce(finite_or_null("frequency_index"), F.lit(0.0)).alias("frequency_index"),
        F.coalesce(F.char_length("definitions"), F.lit(0)).cast("int").alias("definition_chars"),
    )
    feats = ["word_length", "senses", "frequency_index", "definition_chars"]
    m = first_row(df.agg(*[x for c in feats for x in (F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}"))]))
    total = F.lit(0.0)
    for c in feats:
        sd = m[f"s_{c}"]
        sd = 1.0 if not sd else sd
        mean = m[f"m_{c}"] if m[f"m_{c}"] is not None else 0.0
        total = total + F.pow((F.col(c) - F.lit(mean)) / F.lit(sd), 2)
    return df.withColumn("score", F.sqrt(total))


FEATURES = ["word_length", "senses", "frequency_index", "definition_chars"]


def lexicon_feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for every ordered pair of features over rows where both are present."""
    df = with_features(entries(spark, folder)).withColumn("frequency_index", F.col("_freq"))
    pairs = F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a in FEATURES for b in FEATURES
    ])
    long = df.select(F.inline(pairs)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = long.groupBy("feature_a", "feature_b").agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"), F.corr("x", "y").alias("r")
    )
    names = spark.createDataFrame([(a, b) for a in FEATURES for b in FEATURES], "feature_a string, feature_b string")
    out = names.join(agg, ["feature_a", "feature_b"], "left")
    return out.select(
        "feature_a", "feature_b", F.coalesce("n", F.lit(0)).alias("n"),
        F.when((F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r")).alias("correlation"),
    )


def ols_points(df: DataFrame) -> DataFrame:
    return df.select(
        finite_or_null("frequency_index").alias("x"),
        F.log1p(W.sense_count("definitions")).alias("y"),
    ).where(F.col("x").isNotNull())


def lexicon_senses_frequency_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of ln(1 + senses) on frequency: slope, intercept, standard error, t, p, R², r."""
    pts = ols_points(entries(spark, folder))
    agg = pts.agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
    )
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    se = F.sqrt(F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0)) / (F.col("n") - 2) / F.col("sxx"))
    r = F.when(F.col("syy") > 0, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    out = agg.select(
        "n",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, se).alias("std_err"),
        F.when(ok & (se > 0), slope / se).alias("t"),
        F.when(ok, r * r).alias("r_squared"),
        F.when(ok, r).alias("pearson_r"),
    )
    row = first_row(out)  # the fit is one row; only its p-value is finished on the driver
    p = student_t_two_sided(row["t"], row["n"] - 2) if row["t"] is not None else None
    return out.withColumn("p_value", F.lit(p).cast("double")).select(
        "n", "slope", "intercept", "std_err", "t", "p_value", "r_squared", "pearson_r")


def lexicon_senses_frequency_robust_fit(spark: SparkSession, folder: str, trials: int = 100, seed: int = 0) -> DataFrame:
    """Robust line of ln(1 + senses) on frequency: random two-point lines, most inliers wins, refit.

    The ``2 * trials`` points of the trials are the rows with the smallest seeded hashes (one
    per-partition top-n, so the draw does not depend on partitioning); consecutive pairs make the
    candidate lines, at most ``trials`` of them. Inliers lie within the median absolute deviation
    of the target. Every candidate is scored against all points in one partial aggregation over
    (candidate, inlier) pairs, and the winner is refitted by least squares on its inliers.
    """
    pts = ols_points(entries(spark, folder))
    schema = "trials int, threshold double, inliers long, n long, slope double, intercept double"
    stats_ = first_row(pts.agg(F.count(F.lit(1)).alias("n"), F.percentile("y", 0.5).alias("m")))
    n, med = stats_["n"], stats_["m"]
    if not n:
        return spark.createDataFrame([(trials, None, 0, 0, None, None)], schema)
    mad = first_row(pts.agg(F.percentile(F.abs(F.col("y") - F.lit(med)), 0.5).alias("m")))["m"]
    drawn = pts.orderBy(F.xxhash64(F.lit(seed), "x", "y"), "x", "y").limit(2 * trials).collect()
    lines = []
    for t in range(len(drawn) // 2):
        (x1, y1), (x2, y2) = (drawn[2 * t]["x"], drawn[2 * t]["y"]), (drawn[2 * t + 1]["x"], drawn[2 * t + 1]["y"])
        if x1 != x2:
            a = (y2 - y1) / (x2 - x1)
            lines.append((t, a, y1 - a * x1))
    if not lines:
        return spark.createDataFrame([(trials, float(mad), 0, n, None, None)], schema)
    cands = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(a).alias("a"), F.lit(b).alias("b")) for t, a, b in lines])
    inside = F.abs(F.col("y") - (F.col("a") * F.col("x") + F.col("b"))) <= F.lit(mad)
    scores = pts.select("x", "y", F.inline(cands)).where(inside).groupBy("t").agg(F.count(F.lit(1)).alias("k"))
    best = scores.orderBy(F.col("k").desc(), F.col("t").asc()).first()
    if best is None:
        return spark.createDataFrame([(trials, float(mad), 0, n, None, None)], schema)
    _, a, b = next(line for line in lines if line[0] == best["t"])
    inl = pts.where(F.abs(F.col("y") - (F.lit(a) * F.col("x") + F.lit(b))) <= F.lit(mad))
    return inl.agg(
        F.lit(trials).alias("trials"), F.lit(float(mad)).alias("threshold"), F.count(F.lit(1)).alias("inliers"),
        F.lit(n).cast("long").alias("n"),
        F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("intercept"),
    )


def lexicon_flow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Link counts gender → initial → sense bucket, with node ids over all labels in code-point order."""
    df = entries(spark, folder).select(
        F.coalesce("gender", F.lit("UNKNOWN")).alias("g"),
        F.coalesce(F.lower(F.substring("word", 1, 1)), F.lit("UNKNOWN")).alias("i"),
        W.sense_bucket("definitions").alias("b"),
    )
    links = df.select(F.inline(F.array(
        F.struct(F.col("g").alias("source"), F.col("i").alias("target")),
        F.struct(F.col("i").alias("source"), F.col("b").alias("target")),
    ))).groupBy("source", "target").agg(F.count(F.lit(1)).alias("value"))
    labels = df.select(F.explode(F.array("g", "i", "b")).alias("label")).distinct()
    ids = labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("id"))
    src = ids.withColumnRenamed("label", "source").withColumnRenamed("id", "source_id")
    tgt = ids.withColumnRenamed("label", "target").withColumnRenamed("id", "target_id")
    return links.join(src, "source").join(tgt, "target").select("source", "target", "value", "source_id", "target_id")


# ---------------------------------------------------------------- word features


def lexicon_word_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: length, whether it is alphabetic once hyphens are removed, and its initial."""
    df = entries(spark, folder).where(F.col("word").isNotNull())
    return df.select(
        "word", F.char_length("word").cast("int").alias("length"),
        W.is_alpha_word("word").alias("is_alpha"), F.lower(F.substring("word", 1, 1)).alias("initial"),
    )


def lexicon_split_senses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per non-blank sense of each definition, numbered, with the entry's sense count."""
    df = entries(spark, folder).select("word", W.senses_array("definitions").alias("_s"))
    return df.select("word", F.size("_s").cast("int").alias("sense_count"), F.posexplode("_s").alias("_p", "sense")).select(
        "word", "sense_count", (F.col("_p") + 1).cast("int").alias("sense_no"), "sense"
    )


def lexicon_affix_counts(spark: SparkSession, folder: str, max_len: int = 4) -> DataFrame:
    """Counts of lower-cased prefixes and suffixes of lengths 1 to 4."""
    df = entries(spark, folder).where(F.col("word").isNotNull()).select(F.lower("word").alias("w"))
    n = F.least(F.char_length("w"), F.lit(max_len))
    exploded = df.where(F.char_length("w") > 0).select("w", F.explode(F.sequence(F.lit(1), n)).alias("length"))
    affixes = exploded.select("length", F.inline(F.array(
        F.struct(F.lit("prefix").alias("side"), F.expr("left(w, length)").alias("affix")),
        F.struct(F.lit("suffix").alias("side"), F.expr("right(w, length)").alias("affix")),
    )))
    return affixes.groupBy("side", F.col("length").cast("int").alias("length"), "affix").agg(
        F.count(F.lit(1)).alias("count"))


def char_counts(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.explode(W.chars_of(col)).alias("character")).groupBy("character").agg(
        F.count(F.lit(1)).alias("count"))


def lexicon_char_frequency(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent characters of the words, case and accents kept, spaces included."""
    counts = char_counts(entries(spark, folder).where(F.col("word").isNotNull()), "word")
    return top_k(counts, [F.col("count").desc(), F.col("character").asc()], k).select(
        F.col("rank").cast("int"), "character", "count")


# Characters allowed in character n-grams: ASCII letters, Latin-1 letters, digits and hyphen.
CHAR_NGRAM_PATTERN = r"\A[A-Za-z0-9\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}\-]+\z"


def lexicon_char_ngrams(spark: SparkSession, folder: str, nmin: int = 2, nmax: int = 5, k: int = 100) -> DataFrame:
    """The ``k`` most frequent overlapping character n-grams (2 to 5) made of letters, digits and hyphens."""
    df = entries(spark, folder).where(F.col("word").isNotNull()).select(F.lower("word").alias("w"))
    grams = []
    for n in range(nmin, nmax + 1):
        grams.append(F.when(F.char_length("w") >= n, F.transform(
            F.sequence(F.lit(1), F.char_length("w") - n + 1), lambda i: F.substring("w", i, F.lit(n)))
        ).otherwise(F.array().cast("array<string>")))
    exploded = df.select(F.explode(F.flatten(F.array(*grams))).alias("ngram")).where(F.col("ngram").rlike(CHAR_NGRAM_PATTERN))
    counts = exploded.groupBy("ngram").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("ngram").asc()], k).select(F.col("rank").cast("int"), "ngram", "count")


def lexicon_top_suffixes_by_gender(spark: SparkSession, folder: str, ks=(2, 3, 4), top_n: int = 10) -> DataFrame:
    """For masculine and feminine words, the ten commonest endings of lengths 2, 3 and 4."""
    df = entries(spark, folder).where(F.col("gender").isin(*GENDERS) & F.col("word").isNotNull())
    lw = F.lower("word")
    rows = df.select("gender", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"), lw.alias("w"))
    sfx = rows.select("gender", "k", F.expr("right(w, k)").alias("suffix"))
    counts = sfx.groupBy("gender", "k", "suffix").agg(F.count(F.lit(1)).alias("count"))
    top = top_k_per_group(counts, ["gender", "k"], [F.col("count").desc(), F.col("suffix").asc()], top_n)
    listed = Window.partitionBy("gender", "k")  # at most top_n rows per group
    return top.select(
        "gender", F.col("k").cast("int"), F.col("rank").cast("int"), "suffix", "count",
        F.bround(F.lit(100.0) * F.col("count") / F.sum("count").over(listed), 2).alias("pct"),
    )


def common_characters(df: DataFrame, k: int = 20) -> list[str]:
    """The ``k`` most frequent characters of all definitions (ties by character), lower-cased."""
    counts = char_counts(df.where(F.col("definitions").isNotNull()), "definitions")
    top = counts.orderBy(F.col("count").desc(), F.col("character").asc()).limit(k).collect()
    return sorted({r["character"].lower() for r in top})


def lexicon_spelling_complexity(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: letters outside the commonest characters, consonant clusters, and their combined score."""
    df = entries(spark, folder)
    common = common_characters(df)
    uncommon, clusters, score = W.spelling_complexity("word", common)
    return df.where(F.col("word").isNotNull()).select("word", uncommon.alias("uncommon"), clusters.alias("clusters"),
                                                      score.alias("complexity"))


def lexicon_compound_split(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed compound parts of each word, and whether it is hyphenated or long."""
    df = entries(spark, folder)
    return df.select(
        "word", W.compound_parts("word").alias("parts"),
        F.coalesce(F.col("word").contains("-"), F.lit(False)).alias("is_hyphenated"),
        F.coalesce(F.char_length("word") >= 12, F.lit(False)).alias("is_long"),
    )


def lexicon_irregular_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: edit distance to its lemma and whether the form departs irregularly from it."""
    df = entries(spark, folder).where(F.col("word").isNotNull())
    return df.select("word", "base_form", W.irregular_distance("word", "base_form").alias("distance"),
                     W.irregular_flag("word", "base_form").alias("irregular"))


def lexicon_phonotactics(spark: SparkSession, folder: str) -> DataFrame:
    """Per word: vowel-consonant pattern, syllable estimate and stress position."""
    df = entries(spark, folder).where(F.col("word").isNotNull())
    return df.select("word", W.phonotactic_pattern("word").alias("pattern"), W.syllable_count("word").alias("syllables"),
                     W.stress_position("word").alias("stress"))


def lexicon_hypernyms(spark: SparkSession, folder: str) -> DataFrame:
    """A guessed head noun (hypernym) from the first sense of each definition."""
    return entries(spark, folder).select("word", W.hypernym("definitions").alias("hypernym"))


def lexicon_provenance_score(spark: SparkSession, folder: str) -> DataFrame:
    """A completeness score per entry: transcription, lemma, valid gender and frequency, minus odd characters."""
    return entries(spark, folder).select("word", W.provenance_score(
        "word", "phonological_transcription", "base_form", "gender", "frequency_index").alias("score"))


def lexicon_suffix_search(spark: SparkSession, folder: str, suffix: str = "ette", limit: int = 500) -> DataFrame:
    """Words ending with ``suffix`` (exact): the match count and the first ``limit`` matches."""
    df = entries(spark, folder).where(F.col("word").isNotNull() & F.col("word").endswith(F.lit(suffix)))
    matches = df.count()
    order = [F.col("word").asc_nulls_last(), F.col("definitions").asc_nulls_last()]
    return top_k(df.select("word", "definitions"), order, limit, "position").select(
        F.col("position").cast("int"), "word", "definitions", F.lit(matches).cast("long").alias("matches"))


def edit_neighbours_of(words: DataFrame, col: str = "word") -> DataFrame:
    """For each distinct non-empty word, the number of other words exactly one edit away.

    Two distinct words are one edit apart in exactly one of two ways, and both are counted with
    aggregations, never by listing pairs inside a group:

    * **substitution** (same length): the words agree everywhere but at one position ``i``, i.e.
      they share the deletion key ``(word without position i, i)``. All words in such a group are
      mutual neighbours, and two distinct words share at most one group, so a word gains
      ``group size - 1`` from each of its keys.
    * **insertion or deletion** (lengths differ by one): deleting one character of the longer word
      gives the shorter one. Each word's distinct one-character deletions are joined to the set
      of words; every hit is one pair, counted once for each side.

    The work is linear in the total word length, and no key's group is ever expanded into pairs.
    """
    w = words.where(F.col(col).isNotNull() & (F.col(col) != "")).select(F.col(col).alias("w")).distinct()
    n = F.char_length("w")
    deletions = F.transform(
        F.sequence(F.lit(1), n), lambda i: F.concat(F.substring("w", F.lit(1), i - 1), F.substring("w", i + 1, F.lit(1 << 30)))
    )
    dels = w.select("w", F.posexplode(deletions).alias("pos", "d"))
    groups = dels.groupBy("d", "pos").agg(F.count(F.lit(1)).alias("_g"))
    substitution = dels.join(groups, ["d", "pos"]).select("w", (F.col("_g") - 1).alias("_k"))
    hits = dels.select("w", "d").distinct().join(w.select(F.col("w").alias("d")), "d")
    contributions = substitution.unionByName(hits.select("w", F.lit(1).cast("long").alias("_k"))).unionByName(
        hits.select(F.col("d").alias("w"), F.lit(1).cast("long").alias("_k")))
    counts = contributions.groupBy("w").agg(F.sum("_k").alias("_n"))
    return w.join(counts, "w", "left").select(
        F.col("w").alias("word"), F.coalesce("_n", F.lit(0)).cast("long").alias("neighbours"))


def lexicon_edit_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each distinct word, how many other words are exactly one edit away."""
    return edit_neighbours_of(entries(spark, folder))


# ---------------------------------------------------------------- definitions as text


def lexicon_lexical_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Per entry: definition length in characters and letter tokens, and the share of distinct tokens."""
    df = entries(spark, folder).select("word", "definitions", W.letter_tokens("definitions").alias("_t"))
    return df.select(
        "word", F.coalesce(F.char_length("definitions"), F.lit(0)).cast("int").alias("def_chars"),
        F.size("_t").cast("int").alias("def_tokens"),
        (F.size(F.array_distinct("_t")) / F.greatest(F.lit(1), F.size("_t"))).alias("diversity"),
    )


def ngram_rows(df: DataFrame, ns=(2, 3, 4), keep=("word",)) -> DataFrame:
    """Per row and n: the row's ``keep`` columns and its n-grams of definition tokens."""
    toks = df.select(*keep, W.word_token_text("definitions").alias("_t"))
    return toks.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(n).alias("n"), W.text_ngrams(F.col("_t"), n).alias("grams")) for n in ns])))


def lexicon_ngram_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per n from 2 to 4: total and distinct word n-grams of the definitions and their spread over entries."""
    rows = ngram_rows(entries(spark, folder), keep=())
    per_n = rows.groupBy("n").agg(
        F.sum(F.size("grams")).cast("long").alias("total"),
        F.avg(F.size("grams")).alias("mean_per_row"),
        F.percentile(F.size("grams"), 0.5).alias("median_per_row"),
    )
    unique = rows.select("n", F.explode("grams").alias("g")).groupBy("n").agg(F.count_distinct("g").alias("unique"))
    return per_n.join(unique, "n", "left").select(
        F.col("n").cast("int"), "total", F.coalesce("unique", F.lit(0)).alias("unique"), "mean_per_row", "median_per_row")


def lexicon_top_ngrams(spark: SparkSession, folder: str, k: int = 10, examples: int = 2) -> DataFrame:
    """Per n, the ``k`` most frequent n-grams with rows containing them, share of all n-grams and example words.

    Occurrences and containing rows are two partial aggregations (over all n-grams and over each
    row's distinct n-grams). Examples are fetched only for the winners (a broadcast semi-join
    against at most ``3 k`` rows), and only the smallest ``examples`` words per n-gram reach the
    final collect.
    """
    checkpoint_dir(spark)
    # Tokenising is the costly part and three branches read the n-grams, so they are built once.
    rows = ngram_rows(entries(spark, folder), keep=("word",)).checkpoint(eager=True)
    occ = rows.select("n", F.explode("grams").alias("ngram")).groupBy("n", "ngram").agg(
        F.count(F.lit(1)).alias("count"))
    per_row = rows.select("n", "word", F.explode(F.array_distinct("grams")).alias("ngram"))
    ent = per_row.groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("entries"))
    totals = rows.groupBy("n").agg(F.sum(F.size("grams")).alias("_total"))
    best = top_k_per_group(occ, ["n"], [F.col("count").desc(), F.col("ngram").asc()], k)
    winners = F.broadcast(best.select("n", "ngram"))
    ex = per_row.where(F.col("word").isNotNull()).join(winners, ["n", "ngram"], "left_semi").select(
        "n", "ngram", "word").distinct()
    ex = top_k_per_group(ex, ["n", "ngram"], [F.col("word").asc()], examples, "_r").groupBy("n", "ngram").agg(
        F.array_sort(F.collect_list("word")).alias("examples"))
    return best.join(ent.join(winners, ["n", "ngram"], "left_semi"), ["n", "ngram"]).join(totals, "n").join(
        ex, ["n", "ngram"], "left").select(
        F.col("n").cast("int"), F.col("rank").cast("int"), "ngram", F.col("count").cast("long"), "entries",
        (F.col("count") / F.col("_total")).alias("rel_freq"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
    )


def lemma_table(df: DataFrame) -> DataFrame:
    """Stand-in lemmatiser from the lexicon itself: lower(word) → smallest lower(base_form)."""
    return df.where(F.col("word").isNotNull() & F.col("base_form").isNotNull() & (F.col("base_form") != "")).groupBy(
        F.lower("word").alias("form")).agg(F.min(F.lower("base_form")).alias("lemma"))


def lexicon_lemma_frequencies(spark: SparkSession, folder: str, stop_words: list[str] | None = None) -> DataFrame:
    """Lemma counts of definition tokens (letters only, two or more), stop words removed.

    Tokens are counted first and only the distinct tokens are joined to the lemma table, so a
    frequent token costs one join row however often it occurs.
    """
    df = entries(spark, folder)
    stops = sorted(set(stop_words if stop_words is not None else FRENCH_STOP_WORDS))
    toks = df.select(F.explode(W.letter_tokens("definitions")).alias("form")).where(F.char_length("form") >= 2)
    if stops:
        toks = toks.where(~F.col("form").isin(*stops))
    counts = toks.groupBy("form").agg(F.count(F.lit(1)).alias("_n"))
    mapped = counts.join(lemma_table(df), "form", "left").select(F.coalesce("lemma", "form").alias("lemma"), "_n")
    return mapped.groupBy("lemma").agg(F.sum("_n").cast("long").alias("count"))


# Adjective endings of the rule-based stand-in tagger.
ADJECTIVE_SUFFIXES = ["eux", "euse", "ique", "able", "ible", "al", "ale", "aux", "if", "ive", "aire", "el", "elle",
                      "ien", "ienne", "ois", "oise", "ant", "ante", "é", "ée", "és", "ées"]


def lexicon_pos_collocations(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Top adjective-noun (either order) and noun-noun pairs of adjacent definition tokens.

    Tags come from a stand-in tagger: stop words are function words, punctuation breaks pairs,
    lexicon words with a gender are nouns, words with a typical adjective ending are adjectives,
    and other letter tokens are nouns. Pairs are built inside each row with array functions,
    so no window or self-join is needed.
    """
    df = entries(spark, folder)
    nouns = df.where(F.lower(trim_unicode("gender")).isin("m", "f", "m.", "f.")).select(
        F.lower("word").alias("form")).distinct().withColumn("_noun", F.lit(True))
    toks = df.select(F.regexp_extract_all(
        F.lower(F.coalesce("definitions", F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]"), 0).alias("t"))
    pairs = toks.select(F.explode(F.when(F.size("t") >= 2, F.arrays_zip(
        F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(1))).alias("a"),
        F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(1))).alias("b"))).otherwise(F.array())).alias("p")).select(
        F.col("p.a").alias("a"), F.col("p.b").alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    stops = sorted(set(FRENCH_STOP_WORDS))
    adj_re = "(" + "|".join(ADJECTIVE_SUFFIXES) + ")$"

    def tag(side: str):
        tok = F.col(side)
        return (F.when(~tok.rlike(r"^\p{L}+$"), F.lit("PUNCT")).when(tok.isin(*stops), F.lit("STOP"))
                .when(F.col(f"_noun_{side}"), F.lit("NOUN")).when(tok.rlike(adj_re), F.lit("ADJ")).otherwise(F.lit("NOUN")))

    tagged = (counts.join(nouns.withColumnRenamed("form", "a").withColumnRenamed("_noun", "_noun_a"), "a", "left")
              .join(nouns.withColumnRenamed("form", "b").withColumnRenamed("_noun", "_noun_b"), "b", "left")
              .withColumns({"_noun_a": F.coalesce("_noun_a", F.lit(False)), "_noun_b": F.coalesce("_noun_b", F.lit(False))}))
    tagged = tagged.withColumns({"tag_a": tag("a"), "tag_b": tag("b")})
    kind = (F.when((F.col("tag_a") == "ADJ") & (F.col("tag_b") == "NOUN"), F.lit("ADJ NOUN"))
            .when((F.col("tag_a") == "NOUN") & (F.col("tag_b") == "ADJ"), F.lit("NOUN ADJ"))
            .when((F.col("tag_a") == "NOUN") & (F.col("tag_b") == "NOUN"), F.lit("NOUN NOUN")))
    kept = tagged.withColumn("pattern", kind).where(F.col("pattern").isNotNull()).select(
        F.concat_ws(" ", "a", "b").alias("bigram"), "pattern", "count")
    return top_k(kept, [F.col("count").desc(), F.col("bigram").asc()], k).select(
        F.col("rank").cast("int"), "bigram", "pattern", "count")


# ---------------------------------------------------------------- meaning: vectors, clusters, map


def definition_vectors(df: DataFrame, encoder: semantic.Encoder | None = None) -> DataFrame:
    encode = encoder or semantic.hashed_encoder
    return encode(df.where(semantic.has_text("definitions")), "definitions")


def definition_features(df: DataFrame, encoder: semantic.Encoder | None = None) -> DataFrame:
    """ML vectors for model fitting: the sparse hashed vectors directly, or a caller's encoder output."""
    if encoder is None:
        return semantic.hashed_features(df.where(semantic.has_text("definitions")), "definitions")
    return semantic.as_features(definition_vectors(df, encoder))


def lexicon_definition_embeddings(spark: SparkSession, folder: str, encoder: semantic.Encoder | None = None) -> DataFrame:
    """One vector per entry with a non-blank definition (equal definitions give equal vectors)."""
    return definition_vectors(entries(spark, folder), encoder).select("word", "definitions", "embedding")


def clusters_of(df: DataFrame, encoder: semantic.Encoder | None = None, seed: int = 0) -> DataFrame:
    """Every entry with its k-means cluster of definition vectors (null without a definition).

    k-means is fitted on distinct definitions weighted by how often each occurs, which equals
    fitting on all rows; labels are then attached by definition text.
    """
    vec_rows = df.where(semantic.has_text("definitions"))
    n = vec_rows.count()
    if n == 0:
        return df.select("word", "gender", "definitions", F.lit(None).cast("int").alias("cluster"))
    k = semantic.cluster_count(n)
    distinct = vec_rows.groupBy("definitions").agg(F.count(F.lit(1)).cast("double").alias("_w"))
    vectors = definition_features(distinct, encoder)
    labels = semantic.kmeans_labels(vectors, "definitions", k, seed=seed, weight_col="_w")
    return df.join(labels, "definitions", "left").select("word", "gender", "definitions", "cluster")


def lexicon_semantic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The k-means cluster of each entry's definition vector (null without a definition)."""
    return clusters_of(entries(spark, folder)).select("word", "cluster")


def normalised_gender(c="gender"):
    g = F.lower(F.regexp_replace(trim_unicode(c), r"\.$", ""))
    return F.when(g.isin(*GENDERS), g).otherwise(F.lit("unknown"))


def lexicon_cluster_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Per cluster: masculine, feminine and unknown-gender counts, total and feminine ratio."""
    labelled = clusters_of(entries(spark, folder)).where(F.col("cluster").isNotNull())
    g = normalised_gender()
    out = labelled.groupBy("cluster").agg(
        *[F.count_if(g == v).alias(v) for v in ("m", "f", "unknown")], F.count(F.lit(1)).alias("total"))
    return out.withColumn("f_ratio", F.col("f") / F.col("total"))


def lexicon_definition_map_2d(spark: SparkSession, folder: str) -> DataFrame:
    """Two principal-component coordinates per definition vector, joined to entry attributes."""
    df = entries(spark, folder)
    distinct = df.where(semantic.has_text("definitions")).select("definitions").distinct()
    if distinct.isEmpty():
        return spark.createDataFrame([], "word string, gender string, frequency_index double, x double, y double")
    coords = semantic.pca_2d(definition_features(distinct), "definitions")
    return df.join(coords, "definitions", "inner").select("word", "gender", "frequency_index", "x", "y")


def lexicon_definition_neighbour_map(spark: SparkSession, folder: str) -> DataFrame:
    """A map of definitions on which those with like words lie together, joined to entry attributes."""
    df = entries(spark, folder).where(semantic.has_text("definitions"))
    places = neighbour_map(semantic.hashed_encoder(df.select("definitions").distinct(), "definitions")).select("definitions", "x", "y")
    return df.join(places, "definitions").select("word", "gender", "frequency_index", "x", "y")


# ---------------------------------------------------------------- export


def feature_export_of(df: DataFrame, common: list[str]) -> DataFrame:
    _, _, complexity = W.spelling_complexity("word", common)
    return df.where(F.col("word").isNotNull()).select(
        *LEXICON_COLUMNS,
        W.sense_count("definitions").alias("senses"),
        W.hypernym("definitions").alias("hypernym"),
        W.irregular_flag("word", "base_form").alias("irregular"),
        W.phonotactic_pattern("word").alias("pattern"),
        W.syllable_count("word").alias("syllables"),
        W.stress_position("word").alias("stress"),
        complexity.alias("complexity"),
        W.provenance_score("word", "phonological_transcription", "base_form", "gender", "frequency_index").alias("score"),
        W.compound_parts("word").alias("parts"),
    )


def lexicon_feature_export(spark: SparkSession, folder: str) -> DataFrame:
    """The lexicon with its derived features (see :func:`export_features` for the written files)."""
    df = entries(spark, folder)
    return feature_export_of(df, common_characters(df))


def export_features(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the feature table as snappy Parquet and as headered UTF-8 CSV (arrays as JSON text)."""
    from curatio.sources.files import write_csv, write_parquet

    out = lexicon_feature_export(spark, folder)
    write_parquet(out, f"{out_dir}/lexicon_features.parquet")
    write_csv(out, f"{out_dir}/lexicon_features.csv")
