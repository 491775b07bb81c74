"""The operators applied to the stored tables of a dataset folder, each as ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm import (
    boilerplate,
    decontamination,
    language,
    near_duplicates,
    packing,
    personal_data,
    repeated_passages,
    token_files,
    vectors,
    web_archives,
)
from curatio.llm.shared import new_folder
from curatio.sources.tables import read_table

# Appended to each document.
END_ID = 1


def tokenizer_path() -> str:
    """The word-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents as seekable files and returns what reads back from them."""
    output = new_folder(spark, "token-ids")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_path(), output, END_ID)
    return token_files.read_token_files(spark, output)


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Places every document in a training batch of documents of similar length."""
    return packing.pack_batches(read_table(spark, folder, "documents"), tokenizer_path())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id, among all vectors."""
    return vectors.top_matches(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held = language.held_out(F.col("doc_id"))
    model = language.learn(docs.where(~held))
    return language.identify(docs.select("doc_id", held.alias("held_out"), "text"), model).drop("text")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def documents_with_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return decontamination.find_questions(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that many sites share."""
    kept = boilerplate.remove_boilerplate(read_table(spark, folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "lines_removed", F.length(text).cast("long").alias("kept_chars"), F.sha2(text, 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links between those that share 85 % of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), size=4, percent=85)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once in the corpus."""
    kept = repeated_passages.remove_repeated(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all web pages as an archive and returns what reads back from it, without the payloads."""
    output = new_folder(spark, "archive")
    # The pages don't say when they were fetched.
    web_archives.write_archives(read_table(spark, folder, "pages"), output, date="1970-01-01T00:00:00Z")
    pages = web_archives.read_archives(spark, output)
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
