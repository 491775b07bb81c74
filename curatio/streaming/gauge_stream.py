"""Incremental gauge refresh on Structured Streaming.

Landed API pages are read as a file stream in landing order. Each micro-batch parses its good
pages with the explicit record schema, keeps the earliest landed record per (station, day,
level), drops keys the history table already holds (null-safe, NaN as null), and appends the
rest in export form. The anti-join against the sink is what makes the job idempotent: a batch
that is replayed after a crash, or pages landed twice, add nothing. Progress is tracked in a
durable checkpoint folder, so a stopped job resumes where it left off.

There is deliberately no watermark: a new station arrives with its whole history back to 1900,
and a watermark would drop it as late data.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.plans.gauge import EXPORT_COLUMNS, first_landed_per_key, new_rows_of, postprocess
from curatio.session import checkpoint_dir
from curatio.sources.gauge_pages import READING_COLUMNS, RECORD_SCHEMA, page_records, typed_record_columns
from curatio.sources.tables import table_path


def _append(df: DataFrame, sink_path: str) -> None:
    # Partitioned by station so a batch's anti-join reads only the stations it touches.
    # Ranges of station and day keep a station's rows in few files.
    df.repartitionByRange("station_code", "record_date").write.mode("append").partitionBy("station_code").parquet(sink_path)


def export_schema(spark) -> T.StructType:
    """Schema of the sink table: a parsed reading in export form."""
    record = T.StructType([T.StructField("r", RECORD_SCHEMA)])
    readings = spark.createDataFrame([], record).select(*typed_record_columns(F.col("r")))
    return postprocess(readings).schema


def read_sink(spark, sink_path: str) -> DataFrame:
    """The sink table with its columns in export order (an empty sink reads as no rows)."""
    return spark.read.schema(export_schema(spark)).parquet(sink_path).select(*EXPORT_COLUMNS)


def seed_history(history: DataFrame, sink_path: str) -> None:
    """Write the stored history, in export form, as the starting content of the sink table."""
    _append(postprocess(history), sink_path)


def append_unseen(batch: DataFrame, sink_path: str) -> int:
    """Append the batch's unseen readings to the sink; returns how many rows were added."""
    spark = batch.sparkSession
    records = page_records(batch, keep=("fetched_at",))
    fresh = first_landed_per_key(records).select(*READING_COLUMNS).persist()
    # The batch's stations (bounded by the station count) prune the sink's station folders.
    touched = [r[0] for r in fresh.select("station_code").distinct().collect()]
    stored = read_sink(spark, sink_path)
    known = [s for s in touched if s is not None]
    keep = F.col("station_code").isin(*known) if known else F.lit(False)
    if any(s is None for s in touched):
        keep = keep | F.col("station_code").isNull()
    unseen = postprocess(new_rows_of(fresh, stored.where(keep))).persist()
    added = unseen.count()
    if added:
        _append(unseen, sink_path)
    unseen.unpersist()
    fresh.unpersist()
    return added


def page_stream(spark: SparkSession, pages_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed pages as a stream.

    ``pages_path`` is a folder that receives page files, or one landed file (the folder holding it
    is then watched for that file name only).
    """
    schema = spark.read.parquet(pages_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(pages_path):
        reader = reader.option("pathGlobFilter", os.path.basename(pages_path))
        pages_path = os.path.dirname(pages_path)
    return reader.parquet(pages_path)


def run_stream_refresh(spark: SparkSession, pages_path: str, sink_path: str, checkpoint_path: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Consume every landed page file not yet processed, then stop (``availableNow`` trigger)."""
    pages = page_stream(spark, pages_path, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_unseen(batch, sink_path)

    query = (
        pages.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def gauge_stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming refresh over the folder's pages into a fresh sink seeded with its history.

    The sink and the stream checkpoint live in a new subfolder of the shared checkpoint folder;
    the result is the sink table after the stream has consumed every landed page.
    """
    base = os.path.join(checkpoint_dir(spark), "gauge_stream_refresh", uuid.uuid4().hex)
    sink = os.path.join(base, "history")
    seed_history(spark.read.parquet(table_path(folder, "gauge_readings")), sink)
    run_stream_refresh(spark, table_path(folder, "gauge_pages"), sink, os.path.join(base, "checkpoint"))
    return read_sink(spark, sink)
