"""Lines that many sites share: menus, licence notes, footers.

What makes a line boilerplate is on how many distinct sites it stands, not how often. Each line hash
gets a HyperLogLog sketch of its sites; sketches of parts of the corpus merge, so no line's sites
are ever gathered. Where the estimate is too near the threshold to trust, sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.shared import written

# Sites from which on a line is boilerplate. On two sites it may be one page quoting or copying the
# other; a third site with the same line shows that it's passed on as a form, not written for a page.
MIN_SITES = 3
# Sketch size as a power of two, and the relative distance from the threshold that it can't tell:
# over three standard errors of 1.04 / sqrt(2 ** SKETCH_BITS).
SKETCH_BITS = 11
MARGIN = 0.08

WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def stripped(text: Column) -> Column:
    """Without white space of any kind at its ends, such as the carriage return of a CRLF line end."""
    return F.trim(text, F.lit(WHITE_SPACE))


def lines(text: Column) -> Column:
    return F.split(text, "\n")


def without_places(text: Column, gone: Column) -> Column:
    """Text without the lines at the places in ``gone``, in time linear in the number of lines."""
    places = F.array_except(F.sequence(F.lit(0), F.size(lines(text)) - 1), gone)
    # As an array's only item, lines are split once and not anew for each place.
    split = F.array(F.struct(lines(text).alias("lines"), places.alias("places")))
    return F.transform(split, lambda s: F.array_join(F.transform(s["places"], lambda place: s["lines"][place]), "\n"))[0]


def hashed_lines(docs: DataFrame, key: str, text: str, site: str) -> DataFrame:
    """One row per line that isn't blank: doc, place, site and line (hash of the stripped line)."""
    hashes = F.transform(lines(F.col(text)), lambda line: F.when(stripped(line) != "", F.xxhash64(stripped(line))))
    return docs.select(F.col(key).alias("doc"), F.col(site).alias("site"), F.posexplode(hashes).alias("place", "line")).where(
        F.col("line").isNotNull()
    )


def widespread_lines(stood: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The line hashes that stand on ``min_sites`` or more distinct sites, with their first place."""
    spread = written(
        stood.groupBy("line")
        .agg(
            F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"),
            F.min(F.struct("doc", "place")).alias("first"),
        )
        .select("line", "first", F.hll_sketch_estimate("sketch").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN) - 1),
        "spread",
    )
    near = F.col("sites") <= min_sites * (1 + MARGIN) + 1
    # Distinct pairs first, so that a line's sites are counted from a few rows wherever it is frequent.
    counted = (
        stood.join(spread.where(near).select("line"), "line", "left_semi")
        .where(F.col("site").isNotNull())
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return spread.where(~near).select("line", "first").unionByName(spread.join(counted, "line", "left_semi").select("line", "first"))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, key: str = "doc_id", text: str = "text",
                       site: str = "source") -> DataFrame:
    """Every document, its text without boilerplate lines, and ``lines_removed``.

    The first place of such a line (by ``key``, then line) keeps it, so that the text of widely
    copied documents survives once. Lines are compared without surrounding white space; blank ones
    stay. Null sites count as no site, null texts stay null. Of rows with equal keys, all lose
    their lines alike. A ``lines_removed`` column of the input is replaced.
    """
    stood = hashed_lines(docs, key, text, site)
    common = written(widespread_lines(stood, min_sites), "boilerplate")
    gone = (
        stood.join(common, "line")
        .where(F.struct("doc", "place") != F.col("first"))
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_set("place").alias("_gone"))
    )
    return (
        docs.drop("lines_removed")
        .join(gone, docs[key] == F.col("_doc"), "left")
        .select(
            *[F.when(F.col("_gone").isNull(), F.col(text)).otherwise(without_places(F.col(text), F.col("_gone"))).alias(c) if c == text else F.col(c) for c in docs.columns if c != "lines_removed"],
            F.coalesce(F.size("_gone"), F.lit(0)).alias("lines_removed"),
        )
    )
