"""From raw documents to training batches, stage by stage.

Each stage takes all documents that the one before kept, as ``stage(spark, docs, folder)``, and
returns what it keeps with the columns unchanged; the last one returns the documents' places in
training batches. :func:`run` writes every stage to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm import boilerplate, decontamination, language, near_duplicates, packing
from curatio.llm.jobs import tokenizer_path
from curatio.llm.shared import small_batches, written
from curatio.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach; texts without a letter go.

    Three quarters of the labelled ones teach, all others set the least score.
    Without labels no language is known, so every text with a letter stays.
    """
    small_batches(spark)
    held = language.held_out(F.col("doc_id"))
    model = language.learn(docs.where(~held))
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    least = language.least_score(docs.where(held), model)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= least)
    return language.identify(docs, model).where(known).select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many sites share; those with nothing else go."""
    kept = boilerplate.remove_boilerplate(docs).where((F.col("lines_removed") == 0) | (boilerplate.stripped(F.col("text")) != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def first_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id; those without an id stay."""
    small_batches(spark)
    firsts = near_duplicates.near_duplicates(docs).where(F.col("doc_id") == F.col("component_id"))
    kept = docs.join(written(firsts.select("doc_id").distinct(), "firsts"), "doc_id", "left_semi")
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))


def unseen_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return decontamination.without_questions(docs, read_table(spark, folder, "benchmark"))


def batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in a training batch."""
    small_batches(spark)
    return packing.pack_batches(docs, tokenizer_path())


STAGES = [
    ("known language", known_language),
    ("own lines", own_lines),
    ("first of each group", first_of_each),
    ("unseen questions", unseen_questions),
    ("batches", batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
