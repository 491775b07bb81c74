"""Live flood watch: the latest level of every station, kept current while API pages land.

The stream's state holds two days per station: the last day with a reading and the calendar day
before it. Readings may land late, twice or revised; a day's level is always that of the reading
produced last, so neither the order of pages nor their batches change the result. Whenever the
state of a station changes, the stream appends a row to a table of updates, whose last row per
station is its current status. State and progress are in a durable checkpoint: a stopped watch
goes on where it was.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from curatio.functions.values import nan_to_null
from curatio.plans.gauge import FLOOD_THRESHOLD_MM
from curatio.session import checkpoint_dir
from curatio.sources.gauge_pages import page_records
from curatio.sources.tables import table_path
from curatio.streaming.gauge_stream import page_stream

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DAY_COLUMNS = ["record_date", "produced", "level_mm"]
DAYS = "record_date date, produced long, level_mm double"
STATUS = "station_code string, latest_day date, level_mm double, change_mm double, flood_alert boolean"
# Stands for an unknown production date, which is the earliest.
UNKNOWN = -(2**63)


def day_readings(readings: DataFrame) -> DataFrame:
    """Station, day, production time (microseconds) and level of every complete reading."""
    rows = readings.select(
        "station_code", "record_date", F.coalesce(F.unix_micros("data_production_date"), F.lit(UNKNOWN)).alias("produced"),
        nan_to_null("water_level_mm").alias("level_mm"),
    )
    return rows.where("station_code IS NOT NULL AND record_date IS NOT NULL AND level_mm IS NOT NULL")


def last_two_days(history: DataFrame) -> DataFrame:
    """What the watch remembers of stored readings: each station's last day and the calendar day before."""
    days = day_readings(history)
    last = days.groupBy("station_code").agg(F.max("record_date").alias("last_day"))
    recent = days.join(last, "station_code").where(F.col("record_date") >= F.date_sub("last_day", 1))
    best = recent.groupBy("station_code", "record_date").agg(F.max(F.struct("produced", "level_mm")).alias("best"))
    return best.select("station_code", "record_date", "best.*")


def status(days: list[tuple], threshold: float) -> tuple:
    """Last day, its level, the change since the day before and the alert state, from one or two days in order."""
    day, _, level = days[-1]
    change = level - days[0][2] if len(days) == 2 else None
    return day, level, change, level > threshold


class StationWatch(StatefulProcessor):
    """Keeps the last two days of each station and reports every change."""

    def __init__(self, threshold: float):
        self.threshold = threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getListState("days", DAYS)
        self.updates = handle.getValueState("updates", "n long")

    def handleInitialState(self, key: tuple, initialState: pd.DataFrame, timerValues) -> None:
        known = list(self.days.get())
        self.days.put(self.latest([pd.DataFrame(known, columns=DAY_COLUMNS)] * bool(known) + [initialState[DAY_COLUMNS]]))

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = [(day, int(produced), level) for day, produced, level in self.days.get()]
        days = self.latest([pd.DataFrame(known, columns=DAY_COLUMNS)] * bool(known) + [r[DAY_COLUMNS] for r in rows])
        if days == known:
            return
        number = self.updates.get()[0] + 1 if self.updates.exists() else 1
        self.days.put(days)
        self.updates.update((number,))
        yield pd.DataFrame([(key[0], *status(days, self.threshold), number)],
                           columns=["station_code", "latest_day", "level_mm", "change_mm", "flood_alert", "update"])

    @staticmethod
    def latest(frames: list[pd.DataFrame]) -> list[tuple]:
        """The last day of all frames and, if it has a reading, the calendar day before."""
        best = pd.concat(frames).sort_values(DAY_COLUMNS).drop_duplicates("record_date", keep="last").tail(2)
        days = [(r.record_date, int(r.produced), float(r.level_mm)) for r in best.itertuples()]
        return days if len(days) == 2 and days[1][0] - days[0][0] == dt.timedelta(days=1) else days[-1:]

    def close(self) -> None:
        pass


def start_watch(spark: SparkSession, history: DataFrame, base: str) -> None:
    """Stores what the watch in folder ``base`` knows before the first page."""
    last_two_days(history).write.parquet(f"{base}/known")


def run_watch(spark: SparkSession, pages_path: str, base: str, max_files_per_trigger: int | None = None,
              threshold: float = FLOOD_THRESHOLD_MM) -> None:
    """Takes in every page that landed since the last run, then stops.

    ``base`` is the folder given to :func:`start_watch`; it also holds the updates and the progress.
    Failed and malformed pages have no records and are skipped.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    readings = day_readings(page_records(page_stream(session, pages_path, max_files_per_trigger)))
    updates = readings.groupBy("station_code").transformWithStateInPandas(
        StationWatch(threshold), f"{STATUS}, update long", "Append", "None",
        initialState=session.read.parquet(f"{base}/known").groupBy("station_code"),
    )
    query = (
        updates.writeStream.format("parquet").outputMode("append").option("path", f"{base}/updates")
        .option("checkpointLocation", f"{base}/progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()


def current_status(spark: SparkSession, base: str, threshold: float = FLOOD_THRESHOLD_MM) -> DataFrame:
    """One row per station: its last day, level, change since the day before, and whether it is in flood."""
    day = F.struct("record_date", "level_mm")
    known = spark.read.parquet(f"{base}/known").groupBy("station_code").agg(F.max(day).alias("last"), F.min(day).alias("before"), F.count(F.lit(1)).alias("n"))
    first = known.select(
        "station_code", F.col("last.record_date").alias("latest_day"), F.col("last.level_mm").alias("level_mm"),
        F.when(F.col("n") == 2, F.col("last.level_mm") - F.col("before.level_mm")).alias("change_mm"),
        (F.col("last.level_mm") > threshold).alias("flood_alert"), F.lit(0).cast("long").alias("update"),
    )
    rows = first.unionByName(spark.read.schema(f"{STATUS}, update long").parquet(f"{base}/updates"))
    latest = F.max_by(F.struct("latest_day", "level_mm", "change_mm", "flood_alert"), "update")
    return rows.groupBy("station_code").agg(latest.alias("s")).select("station_code", "s.*")


def gauge_live_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status of every station after all landed pages went through the live watch, on top of the stored history."""
    base = os.path.join(checkpoint_dir(spark), "gauge_live_status", uuid.uuid4().hex)
    start_watch(spark, spark.read.parquet(table_path(folder, "gauge_readings")), base)
    run_watch(spark, table_path(folder, "gauge_pages"), base)
    return current_status(spark, base)
