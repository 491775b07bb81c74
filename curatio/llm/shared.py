"""Scratch tables and files in the folder that all executors share."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a folder of this run alone, below the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def small_batches(spark: SparkSession, most: str = "8m") -> None:
    """Has the session hand texts to Python in batches of at most ``most`` bytes.

    Spark's default allows 64 MB, of which each running task holds several copies outside the heap.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", most)


def lots(texts: Sequence[str | None], most_chars: int) -> Iterator[slice]:
    """Slices of neighbouring texts that hold at most ``most_chars`` characters together; a longer text is alone."""
    start = held = 0
    for at, text in enumerate(texts):
        size = len(text or "")
        if held and held + size > most_chars:
            yield slice(start, at)
            start, held = at, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))


def release_memory() -> None:
    """Gives memory that this Python worker has freed back to the system.

    Workers wait for further tasks beside the JVM, and allocators would keep the most they ever held.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read again.

    Later steps then neither compute it anew nor depend on the executors that made it. Spark deletes
    the shuffle files of finished work when the driver collects garbage, so that is asked for here:
    the disk then holds one step's shuffles instead of all.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As :func:`written`, for the length of a ``with`` block, which then deletes the files.

    For tables that are large and only lead to other written tables.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    df.write.parquet(folder)
    spark.sparkContext._jvm.System.gc()
    try:
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered(texts: DataFrame) -> tuple[DataFrame, Callable[[str], Column]]:
    """``texts`` (doc, body) with a number of its own, above all others, for each row whose doc is null.

    Also returns what turns a column of such numbers back into nulls.
    """
    found = texts.agg(F.max("doc").alias("most"), F.count_if(F.col("doc").isNull()).alias("n")).first()
    if not found["n"]:
        return texts, F.col
    most = max(found["most"] or 0, 0)
    # Written once: the numbers differ from run to run.
    given = written(texts.where(F.col("doc").isNull()).select((F.monotonically_increasing_id() + most + 1).alias("doc"), "body"), "numbered")
    return texts.where(F.col("doc").isNotNull()).unionByName(given), lambda name: F.when(F.col(name) <= most, F.col(name))


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (``file:/x``, ``s3://...``, ``hdfs://...``) or a plain local path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)
