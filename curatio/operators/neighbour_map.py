"""A map of vectors that keeps neighbours together, for data that no flat projection can show.

A sample of landmarks, whose number is a parameter, gets its places by fitting: each landmark is tied
to its nearest ones, and the places are moved until near landmarks are near on the map and others
apart. Every other vector then goes between the landmarks most like it, in one pass over the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDMARKS = 600
NEIGHBOURS = 10
STEPS = 300
# Landmarks that a vector is placed between.
ANCHORS = 3


def neighbour_ties(vectors: np.ndarray, k: int) -> np.ndarray:
    """Strength of the tie between each two landmarks, adding up to 1; only the ``k`` nearest are tied."""
    distance = np.maximum(np.add.outer((vectors**2).sum(1), (vectors**2).sum(1)) - 2 * vectors @ vectors.T, 0)
    np.fill_diagonal(distance, np.inf)
    nearest = np.argsort(distance, axis=1, kind="stable")[:, :k]
    rows = np.arange(len(vectors))[:, None]
    near = distance[rows, nearest]
    # Measured from the nearest one on, so that lone landmarks are tied as firmly as crowded ones.
    strength = np.exp(-(near - near[:, :1]) / (near.mean(axis=1, keepdims=True) + 1e-12))
    ties = np.zeros_like(distance)
    ties[rows, nearest] = strength / strength.sum(axis=1, keepdims=True)
    return (ties + ties.T) / (2 * len(vectors))


def fitted_places(vectors: np.ndarray, k: int = NEIGHBOURS, steps: int = STEPS) -> np.ndarray:
    """Two coordinates per landmark. Starts from the two main axes, so the same landmarks give the same map."""
    centred = vectors - vectors.mean(axis=0)
    axes = np.linalg.svd(centred, full_matrices=False)[2][:2]
    places = np.zeros((len(vectors), 2))
    places[:, : len(axes)] = centred @ axes.T
    places *= 1e-2 / (places.std() or 1)
    # Equal starting places could never part.
    places += 1e-4 * np.random.default_rng(0).standard_normal(places.shape)
    ties, speed = neighbour_ties(vectors, min(k, len(vectors) - 1)), np.zeros_like(places)
    for step in range(steps):
        closeness = 1 / (1 + np.add.outer((places**2).sum(1), (places**2).sum(1)) - 2 * places @ places.T)
        np.fill_diagonal(closeness, 0)
        # Ties pull harder at first, so that groups form before they settle.
        pull = ((4 if step < steps // 3 else 1) * ties - closeness / closeness.sum()) * closeness
        slope = 4 * (pull.sum(axis=1)[:, None] * places - pull @ places)
        speed = (0.5 if step < steps // 3 else 0.8) * speed - len(places) / 6 * slope
        places = places + speed
        places -= places.mean(axis=0)
    return places


def neighbour_map(vectors: DataFrame, column: str = "embedding", landmarks: int = LANDMARKS) -> DataFrame:
    """Adds the map coordinates ``x`` and ``y`` to every row of ``vectors``, whose ``column`` holds an array.

    Landmarks are drawn from the distinct vectors by a hash, so the same table gives the same map.
    Null vectors have no place; up to two distinct vectors lie on a line.
    """
    distinct = vectors.where(F.col(column).isNotNull()).select(column).distinct()
    drawn = np.array([r[0] for r in distinct.orderBy(F.xxhash64(column), column).limit(landmarks).collect()], "float64")
    places = fitted_places(drawn) if len(drawn) > 2 else np.array([[k, 0.0] for k in range(len(drawn))])
    at = vectors.columns.index(column)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = (drawn**2).sum(axis=1) if len(drawn) else None
        for batch in batches:
            known = batch.column(at).is_valid().to_numpy(zero_copy_only=False)
            found = np.full((batch.num_rows, 2), np.nan)
            if known.any():
                rows = np.array(batch.column(at).drop_null().to_pylist(), "float64")
                distance = np.maximum(sizes + (rows**2).sum(axis=1)[:, None] - 2 * rows @ drawn.T, 0)
                nearest = np.argsort(distance, axis=1, kind="stable")[:, :ANCHORS]
                weight = 1 / (np.take_along_axis(distance, nearest, axis=1) ** 2 + 1e-9)
                found[known] = (weight[:, :, None] * places[nearest]).sum(axis=1) / weight.sum(axis=1, keepdims=True)
            coordinates = [pa.array(found[:, k], pa.float64(), mask=~known) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *coordinates], names=[*batch.schema.names, "x", "y"])

    schema = T.StructType([*vectors.schema.fields, T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    return vectors.mapInArrow(place, schema)
