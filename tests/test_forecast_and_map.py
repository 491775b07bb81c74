"""Level forecasts against held-out days, and the neighbour map against a flat projection."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np

from curatio.operators.neighbour_map import neighbour_map
from curatio.operators.semantic import hashed_encoder
from curatio.plans import gauge_forecast, lexicon
from tests.conftest import data_root


def test_forecasts_beat_the_same_level_as_today(spark):
    rows = gauge_forecast.gauge_forecast_errors(spark, os.path.join(data_root(), "sf0.1")).collect()
    assert sorted(r.days_ahead for r in rows) == list(range(1, 8))
    assert all(r.forecast_rms_mm < r.same_as_today_rms_mm and r.forecast_mean_mm < r.same_as_today_mean_mm for r in rows)
    assert all(0.8 < r.within_range <= 1 for r in rows)


def test_forecast_of_a_known_river(spark, scratch_dir):
    """A made-up river with a yearly wave, whose deviations halve every day."""
    first, rows, off = dt.date(2020, 1, 1), [], 0.0
    usual = lambda day: 1000 + 300 * math.sin(2 * math.pi * day.timetuple().tm_yday / 366)
    for k in range(2200):
        off = 800.0 if k % 40 == 39 else -800.0 if k % 40 == 19 else off / 2
        rows.append(("S", first + dt.timedelta(k), usual(first + dt.timedelta(k)) + off))
    rows += [("S", first, None), ("T", first, 5.0), ("U", None, 1.0)]
    spark.createDataFrame(rows, "location_code string, record_date date, water_level_mm double").write.parquet(f"{scratch_dir}/gauge_readings.parquet")
    found = {r.days_ahead: r for r in gauge_forecast.gauge_level_forecast(spark, scratch_dir).collect()}
    assert {r.location_code for r in found.values()} == {"S"} and len(found) == 7
    # The last deviation is that of day 2199, a jump.
    assert found[1].day == first + dt.timedelta(2200)
    assert abs(found[1].level_mm - usual(found[1].day) - off / 2) < 80 and found[1].low_mm < found[1].level_mm < found[1].high_mm


def kept_neighbours(vectors: np.ndarray, places: np.ndarray, k: int = 10) -> float:
    """Share of each point's ``k`` nearest vectors that are among its ``k`` nearest on the map."""
    def nearest(points):
        distance = ((points[:, None] - points[None]) ** 2).sum(-1)
        np.fill_diagonal(distance, np.inf)
        return np.argsort(distance, axis=1)[:, :k]

    return np.mean([len(set(a) & set(b)) / k for a, b in zip(nearest(vectors), nearest(places))])


def test_map_keeps_more_neighbours_than_a_projection(spark):
    folder = os.path.join(data_root(), "sf0.01")
    texts = lexicon.entries(spark, folder).where("trim(definitions) != ''").select("definitions").distinct().orderBy("definitions").limit(900)
    rows = neighbour_map(hashed_encoder(texts, "definitions"), landmarks=400).collect()
    vectors, places = np.array([r.embedding for r in rows]), np.array([(r.x, r.y) for r in rows])
    centred = vectors - vectors.mean(axis=0)
    flat = centred @ np.linalg.svd(centred, full_matrices=False)[2][:2].T
    assert kept_neighbours(vectors, places) > 1.2 * kept_neighbours(vectors, flat)
    assert lexicon.lexicon_definition_neighbour_map(spark, folder).where("x IS NULL OR isnan(x)").count() == 0


def test_map_of_few_and_null_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, None), (3, [1.0, 0.0])], "id int, embedding array<double>")
    assert {r.id: (r.x, r.y) for r in neighbour_map(df).collect()} == {1: (0.0, 0.0), 2: (None, None), 3: (0.0, 0.0)}
    assert neighbour_map(df.limit(0)).count() == 0
