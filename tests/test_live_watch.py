"""The live flood watch: equal to reference SQL whatever the batches, with late, revised and replayed readings."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curatio.plans import gauge_sql
from curatio.streaming import gauge_watch
from tests.compare import assert_same, duckdb_over
from tests.conftest import data_root

PAGES = "page_id long, http_status int, body string"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name):
    folder = os.path.join(data_root(), name)
    assert_same(gauge_watch.gauge_live_status(spark, folder), duckdb_over(folder), gauge_sql.LIVE_STATUS)


def test_batches_restarts_and_replays_change_nothing(spark, scratch_dir):
    """Pages land latest first, one batch each, in two runs; then all of them land again."""
    folder = os.path.join(data_root(), "odd")
    pages = spark.read.parquet(f"{folder}/gauge_pages.parquet").withColumn("part", F.ntile(4).over(Window.orderBy(F.desc("page_id"))))
    landing, base = f"{scratch_dir}/landing", f"{scratch_dir}/watch"
    gauge_watch.start_watch(spark, spark.read.parquet(f"{folder}/gauge_readings.parquet"), base)
    for parts in ([1, 2], [3, 4], [1, 2, 3, 4]):
        for part in parts:
            pages.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
        before = spark.read.parquet(f"{base}/updates").count() if parts == [1, 2, 3, 4] else None
        gauge_watch.run_watch(spark, landing, base, max_files_per_trigger=1)
    assert spark.read.parquet(f"{base}/updates").count() == before
    assert_same(gauge_watch.current_status(spark, base), duckdb_over(folder), gauge_sql.LIVE_STATUS)


def test_late_and_revised_readings(spark, scratch_dir):
    """Readings made up for the test; each page lands in a batch of its own."""
    history = spark.createDataFrame(
        [("A", "2026-01-01", "2026-01-02", 5000.0), ("A", "2026-01-02", None, 5900.0), ("B", "2026-01-05", None, 100.0), ("C", "2026-01-05", None, float("nan"))],
        "station_code string, day string, made string, water_level_mm double",
    ).selectExpr("station_code", "date(day) record_date", "timestamp(made) data_production_date", "water_level_mm")
    landing, base = f"{scratch_dir}/landing", f"{scratch_dir}/watch"
    gauge_watch.start_watch(spark, history, base)
    seen = []
    for number, (day, level, made) in enumerate([
        ("2026-01-02", 6100, "2026-01-03T00:00:00Z"),  # revises the last stored day
        ("2026-01-04", 6500, None),  # leaves a gap
        ("2026-01-03", 6400, "2026-01-04T00:00:00Z"),  # late: gives the change
        ("2026-01-03", 6300, "2026-01-03T00:00:00Z"),  # older than what is known
        ("2026-01-01", 9999, "2026-02-01T00:00:00Z"),  # too old to matter
        ("2026-01-04", "5800.0", "2026-01-05T00:00:00Z"),  # ends the alert
    ]):
        record = {"code_station": "A", "date_obs_elab": day, "resultat_obs_elab": level, "date_prod": made}
        rows = [(number, 200, json.dumps({"data": [record]})), (100, 503, "<html>"), (101, 200, '{"data": [{"code_')]
        spark.createDataFrame(rows, PAGES).coalesce(1).write.mode("append").parquet(landing)
        gauge_watch.run_watch(spark, landing, base)
        found = {r.station_code: (str(r.latest_day), r.level_mm, r.change_mm, r.flood_alert) for r in gauge_watch.current_status(spark, base).collect()}
        assert found.pop("B") == ("2026-01-05", 100.0, None, False)
        seen.append(found.pop("A"))
        assert not found
    late = ("2026-01-04", 6500.0, 100.0, True)
    assert seen == [("2026-01-02", 6100.0, 1100.0, True), ("2026-01-04", 6500.0, None, True), late, late, late, ("2026-01-04", 5800.0, -600.0, False)]
