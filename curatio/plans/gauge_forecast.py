"""Forecasts of daily river levels, and how good they would have been.

A site's level is its usual level for the season, plus how far the last year lay above or below that,
plus a deviation. What is left of the deviation after one to seven days is fitted per site over its
whole history, and so is the error that remains. Flood waves pass sooner than ordinary high or low
water, so they are fitted apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.plans.gauge import level, readings

DAYS_AHEAD = 7
# Days before and after that share in a day's usual level.
SEASON_DAYS = 15
# Nine in ten levels are expected within so many standard errors.
MARGIN = 1.645
# Deviations beyond so many standard deviations are waves.
WAVE = 2.0


def site_days(df: DataFrame) -> DataFrame:
    """Each site's highest level per day."""
    rows = level(df).where("water_level_mm IS NOT NULL AND record_date IS NOT NULL")
    return rows.groupBy("location_code", F.col("record_date").alias("day")).agg(F.max("water_level_mm").alias("mm"))


def usual_levels(days: DataFrame) -> DataFrame:
    """Mean level of every site around each day of the year, from all its years; ``normal`` for all 366 days."""
    per_day = days.groupBy("location_code", F.dayofyear("day").alias("of_year")).agg(F.sum("mm").alias("total"), F.count(F.lit(1)).alias("n"))
    every = per_day.select("location_code").distinct().select("location_code", F.explode(F.sequence(F.lit(1), F.lit(366))).alias("of_year"))
    # At most 366 rows per site; the year's ends are seen from both sides.
    around = Window.partitionBy("location_code").orderBy("at").rangeBetween(-SEASON_DAYS, SEASON_DAYS)
    whole = Window.partitionBy("location_code")
    wide = every.join(per_day, ["location_code", "of_year"], "left").select("*", F.explode(F.array(*[F.col("of_year") + 366 * k for k in (-1, 0, 1)])).alias("at"))
    normal = F.coalesce(F.sum("total").over(around) / F.sum("n").over(around), F.sum("total").over(whole) / F.sum("n").over(whole))
    return wide.withColumn("normal", normal).where("at = of_year").select("location_code", "of_year", "normal")


def deviations(days: DataFrame, usual: DataFrame) -> DataFrame:
    """``days`` with the usual level ``normal``, the ``offset`` of the year up to then, the deviation ``off`` and whether it is a wave."""
    apart = days.withColumn("of_year", F.dayofyear("day")).join(usual, ["location_code", "of_year"]).withColumn("raw", F.col("mm") - F.col("normal"))
    spread = apart.groupBy("location_code").agg((WAVE * F.stddev_pop("raw")).alias("spread"))
    year = Window.partitionBy("location_code").orderBy(F.unix_date("day")).rangeBetween(-364, 0)
    calm = F.when(F.abs("raw") <= F.col("spread"), F.col("raw"))
    off = apart.join(spread, "location_code").withColumn("offset", F.coalesce(F.avg(calm).over(year), F.lit(0.0)))
    return off.withColumn("off", F.col("raw") - F.col("offset")).withColumn("wave", F.abs("off") > F.col("spread")).drop("spread")


def pairs_ahead(off: DataFrame) -> DataFrame:
    """Each day beside the days one to seven days later that have a level, with their deviation from its offset."""
    now = off.select(
        "location_code", "wave", "offset", F.col("mm").alias("now_mm"), F.col("off").alias("now"),
        F.explode(F.sequence(F.lit(1), F.lit(DAYS_AHEAD))).alias("ahead"), "day",
    ).withColumn("day", F.date_add("day", F.col("ahead")))
    later = off.select("location_code", "day", "mm", "normal", "raw", *[c for c in off.columns if c == "held_out"])
    return now.join(later, ["location_code", "day"]).withColumn("later", F.col("raw") - F.col("offset"))


def fitted(pairs: DataFrame) -> DataFrame:
    """Per site, days ahead and kind of deviation: the share of it that is left, and the standard error of that forecast."""
    xy, xx, yy = (F.sum(F.col(a) * F.col(b)) for a, b in (("later", "now"), ("now", "now"), ("later", "later")))
    left = F.coalesce(F.try_divide(xy, xx), F.lit(0.0))
    return pairs.groupBy("location_code", "ahead", "wave").agg(left.alias("left"), F.sqrt(F.greatest(yy - left * xy, F.lit(0.0)) / F.count(F.lit(1))).alias("error"))


def gauge_level_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's levels in the seven days after its last reading, with the range that holds nine in ten."""
    days = site_days(readings(spark, folder))
    usual = usual_levels(days)
    off = deviations(days, usual)
    last = off.groupBy("location_code").agg(F.max_by(F.struct("day", "off", "offset", "wave"), "day").alias("last")).withColumn("wave", F.col("last.wave"))
    ahead = last.join(fitted(pairs_ahead(off)), ["location_code", "wave"]).withColumn("day", F.date_add("last.day", F.col("ahead")))
    known = ahead.withColumn("of_year", F.dayofyear("day")).join(usual, ["location_code", "of_year"])
    mm = F.col("normal") + F.col("last.offset") + F.col("left") * F.col("last.off")
    return known.select(
        "location_code", "day", F.col("ahead").alias("days_ahead"), mm.alias("level_mm"),
        (mm - MARGIN * F.col("error")).alias("low_mm"), (mm + MARGIN * F.col("error")).alias("high_mm"),
    )


def gauge_forecast_errors(spark: SparkSession, folder: str, held_out_days: int = 365) -> DataFrame:
    """How far forecasts would have been off in each site's last year, fitted on the years before.

    Root mean square and mean absolute errors per days ahead, beside those of expecting the same level as today.
    """
    days = site_days(readings(spark, folder))
    whole = Window.partitionBy("location_code")
    days = days.withColumn("held_out", F.col("day") > F.date_sub(F.max("day").over(whole), held_out_days))
    before = days.where("NOT held_out")
    usual = usual_levels(before)
    model = fitted(pairs_ahead(deviations(before, usual)))
    tried = pairs_ahead(deviations(days, usual)).where("held_out").join(model, ["location_code", "ahead", "wave"])
    forecast = F.col("normal") + F.col("offset") + F.col("left") * F.col("now")
    misses = {"forecast": F.col("mm") - forecast, "same_as_today": F.col("mm") - F.col("now_mm")}
    return tried.groupBy(F.col("ahead").alias("days_ahead")).agg(
        F.count(F.lit(1)).alias("forecasts"),
        *[F.sqrt(F.avg(miss * miss)).alias(f"{name}_rms_mm") for name, miss in misses.items()],
        *[F.avg(F.abs(miss)).alias(f"{name}_mean_mm") for name, miss in misses.items()],
        F.avg((F.abs(misses["forecast"]) <= MARGIN * F.col("error")).cast("double")).alias("within_range"),
    )
