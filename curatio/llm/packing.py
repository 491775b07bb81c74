"""Batches of documents of similar length, with the bucket boundaries that waste the fewest pad tokens."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.encoding import word_encoder
from curatio.llm.shared import release_memory, written

BUCKETS = 16
# Padded tokens that a batch may hold; a longer document is a batch of its own.
TOKEN_BUDGET = 65_536
# Lengths are counted in classes of at most 1/64 of their size, so that any corpus has a few
# thousand classes at most.
CLASS_BITS = 6
# Rows that are numbered together within a bucket.
ROWS_PER_SHARD = 100_000


def token_lengths(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number of tokens of every whole text (null: 0), as columns ``key`` and ``n_tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                lengths = [len(ids) // 4 for ids in encoder.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64())], names=[key, "n_tokens"])
        release_memory()

    return docs.select(F.col(key).cast("long"), text).mapInArrow(count, f"{key} long, n_tokens long")


def length_class(length):
    """Class of a length: the length without its bits below the seven highest."""
    step = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - CLASS_BITS).cast("int")
    return F.call_function("shiftright", length, step).cast("long") + (step.cast("long") * (1 << 40))


def best_boundaries(longest: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` ranges of lengths with the least padding in total.

    ``longest`` are the classes' greatest lengths in ascending order and ``counts`` their numbers
    of documents. Each document is padded to its range's bound. As the documents' own tokens are
    fixed, least padding is the least sum of padded lengths: a dynamic programme over the number
    of ranges and the class where the last one ends.
    """
    longest, before = np.asarray(longest, "int64"), np.concatenate([[0], np.cumsum(counts)]).astype("float64")
    n = len(longest)
    if not n:
        return []
    best, cuts = before[1:] * longest, []
    for _ in range(1, min(buckets, n)):
        # best[i]: classes 0..i in the ranges so far; the next range takes classes i+1..j.
        through = np.concatenate([[0.0], best])
        new, cut = np.empty(n), np.empty(n, "int64")
        for j in range(n):
            costs = through[: j + 1] + (before[j + 1] - before[: j + 1]) * longest[j]
            cut[j] = np.argmin(costs)
            new[j] = costs[cut[j]]
        cuts.append(cut)
        best = new
    bounds, j = [int(longest[-1])], n - 1
    for cut in reversed(cuts):
        j = int(cut[j]) - 1
        if j < 0:
            break
        bounds.append(int(longest[j]))
    return bounds[::-1]


def pack_batches(docs: DataFrame, tokenizer: str, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its place in a training batch.

    Columns: ``key``, n_tokens, padded_tokens (its bucket's bound), bucket (from 0, shortest
    first), batch_id (string, unique over all buckets) and slot (from 0 within the batch). A batch
    holds as many documents of one bucket as fit the budget when padded, at least one. Null and
    empty texts have length 0 and are padded to their bucket's bound; repeated keys stay separate
    rows; no rows give no batches.
    """
    lengths = written(token_lengths(docs, tokenizer, key, text), "lengths")
    # One row per class of lengths: the whole corpus in a few thousand rows.
    classes = (
        lengths.groupBy(length_class(F.col("n_tokens")).alias("class"))
        .agg(F.max("n_tokens").alias("longest"), F.count(F.lit(1)).alias("n"))
        .orderBy("longest")
        .collect()
    )
    bounds = best_boundaries([c.longest for c in classes], [c.n for c in classes], buckets)
    if not bounds:
        bounds = [0]
    sizes = [0] * len(bounds)
    for c in classes:
        sizes[int(np.searchsorted(bounds, c.longest))] += c.n
    shards = [max(1, -(-size // ROWS_PER_SHARD)) for size in sizes]
    per_batch = [max(1, token_budget // max(1, bound)) for bound in bounds]

    def of_bucket(values: Sequence[int]):
        return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("bucket") + 1)

    bucket = F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b < F.col("n_tokens")))
    placed = lengths.withColumn("bucket", bucket).withColumn(
        "shard", F.pmod(F.xxhash64(key, F.lit("shard")), of_bucket(shards))
    )
    # A bucket is numbered in shards of bounded size, so one that holds most rows is still spread.
    row = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy(F.xxhash64(key), key)) - 1
    return placed.withColumn("row", row).select(
        key,
        "n_tokens",
        of_bucket(bounds).cast("long").alias("padded_tokens"),
        "bucket",
        F.concat_ws("-", "bucket", "shard", F.floor(F.col("row") / of_bucket(per_batch))).alias("batch_id"),
        (F.col("row") % of_bucket(per_batch)).cast("int").alias("slot"),
    )
