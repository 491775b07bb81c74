"""The streaming refresh: same rows as the batch refresh, whatever the batches; restarts and replays add nothing."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from curatio.plans import gauge
from curatio.streaming import gauge_stream


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_equals_batch_refresh_in_several_batches(spark, scratch_dir):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    pages = spark.read.parquet(os.path.join(folder, "gauge_pages.parquet"))
    landing = os.path.join(scratch_dir, "landing")
    # Land the pages as four files in landing order, one micro-batch each.
    ordered = pages.withColumn("_b", F.ntile(4).over(Window.orderBy("fetched_at", "page_id")))
    for b in range(1, 5):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(landing)
    sink = os.path.join(scratch_dir, "history")
    ckpt = os.path.join(scratch_dir, "checkpoint")
    gauge_stream.seed_history(spark.read.parquet(os.path.join(folder, "gauge_readings.parquet")), sink)
    gauge_stream.run_stream_refresh(spark, landing, sink, ckpt, max_files_per_trigger=1)
    want = rows_of(gauge.gauge_append_refresh(spark, folder))
    assert rows_of(gauge_stream.read_sink(spark, sink)) == want

    # Restart on the same checkpoint: nothing new is consumed or added.
    gauge_stream.run_stream_refresh(spark, landing, sink, ckpt, max_files_per_trigger=1)
    assert rows_of(gauge_stream.read_sink(spark, sink)) == want

    # Replaying already-processed pages under a fresh checkpoint adds no row either.
    gauge_stream.run_stream_refresh(spark, landing, sink, os.path.join(scratch_dir, "checkpoint2"))
    assert rows_of(gauge_stream.read_sink(spark, sink)) == want


def test_registered_stream_query_matches_batch(spark):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "sf0.01")
    assert rows_of(gauge_stream.gauge_stream_refresh(spark, folder)) == rows_of(gauge.gauge_append_refresh(spark, folder))


def test_append_refresh_writes_new_version(spark, scratch_dir):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    out = os.path.join(scratch_dir, "v2")
    report = gauge.run_append_refresh(
        spark, os.path.join(folder, "gauge_readings.parquet"), os.path.join(folder, "gauge_pages.parquet"), out)
    assert report["written"] and report["new_rows"] > 0
    written = spark.read.parquet(os.path.join(out, "history.parquet"))
    assert rows_of(written) == rows_of(gauge.gauge_append_refresh(spark, folder))
    manifest = spark.read.json(os.path.join(out, "metadata.json")).first()
    assert manifest["row_count"] == written.count()
    # Run again on the new version with the same pages: nothing is new, nothing is written.
    again = gauge.run_append_refresh(
        spark, os.path.join(out, "history.parquet"), os.path.join(folder, "gauge_pages.parquet"), os.path.join(scratch_dir, "v3"))
    assert again["new_rows"] == 0 and not again["written"]
