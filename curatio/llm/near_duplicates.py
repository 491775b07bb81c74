"""Documents whose word shingles overlap by a given Jaccard similarity, grouped by their links.

Shingles are put in one order, rare ones first. Two similar documents share at least one shingle
among their first few; if both look further, they must share correspondingly more. Each document's
prefix is as long as its estimated candidates make worthwhile: where the first shingles are
frequent, a longer prefix that asks for more matches leaves fewer pairs to verify.

Groups of copies are never expanded into pairs. Equal sets of shingles count once. Of the rest,
every document is first compared with one other per shared shingle; only documents that this leaves
in different components are paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.components import connected_components
from curatio.llm.shared import lots, numbered, passing, release_memory, written
from curatio.llm.shingles import mixed, shingle_sets

# Frequent shingles whose counts set the order; all others count as rare. Order never changes results.
ORDERED = 1 << 18
# Shingles counted together, and how often one must occur among them to be reported.
COUNTED_AT_ONCE = 1 << 20
LEAST_COUNT = 3
# Matches that a prefix can ask for, and the cost of verifying a pair in postings read.
MOST_MATCHES = 6
VERIFY_COST = 30

# Parts of all shingles that look for their holders one after the other: the disk holds the shuffles of one part.
SHINGLE_PARTS = 4

# Characters of texts whose shingles are hashed together.
CHARS_AT_ONCE = 1 << 20
# Size of a set's bitmap: sets that differ in more bits than they may differ in shingles aren't similar.
BITS = 1024
# Holders of one shingle that are compared in one block.
HOLDERS_PER_BLOCK = 1000


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    for batch in batches:
        docs, texts = (c.to_pylist() for c in batch.columns)
        for lot in lots(texts, CHARS_AT_ONCE):
            yield docs[lot], list(shingle_sets(texts[lot], size))
    release_memory()


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each of some classes, packed in 64-bit integers.

    There are BITS classes or, for large sets, the power of two from twice the set's size on. The
    halves of a bitmap combine to the one with half the classes.
    """
    bits = max(BITS, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles >> 7) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view("int64")


def shortest(bits: np.ndarray) -> np.ndarray:
    """The bitmap combined to BITS classes."""
    return np.bitwise_xor.reduce(bits.reshape(-1, BITS // 64), axis=0)


def _digest(size: int):
    """Per document the size, two checksums and the bitmap of its set; frequent shingles as rows marked so."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "n", "sum", "check", "bits", "short", "frequent"]
        waiting, n_waiting = [], 0

        def frequent() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts >= LEAST_COUNT
            nothing = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_arrays(
                [nothing, pa.array(counts[often]), pa.array(found[often]), nothing, *2 * [pa.nulls(len(nothing), pa.list_(pa.int64()))],
                 pa.array(np.ones(len(nothing), bool))],
                names=names,
            )

        for docs, sets in _sets(batches, size):
            sums = [(int(s.sum()), int(mixed(s.view("uint64")).view("int64").sum())) for s in sets]
            columns = (docs, [len(s) for s in sets], [a for a, _ in sums], [b for _, b in sums])
            bits = [bitmap(s) for s in sets]
            maps = [pa.array(b, pa.list_(pa.int64())) for b in (bits, [shortest(b) for b in bits])]
            yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], *maps, pa.array(np.zeros(len(docs), bool))], names=names)
            waiting += sets
            n_waiting += sum(map(len, sets))
            if n_waiting > COUNTED_AT_ONCE:
                yield frequent()
                waiting, n_waiting = [], 0
        if waiting:
            yield frequent()

    return digest


def best_prefix(counts: np.ndarray, n: int, least_overlap: int) -> tuple[int, int]:
    """Prefix length and matches asked for; ``counts``: estimated frequency of the set's shingles in order."""
    read = np.cumsum(counts)
    matches = np.arange(1, min(MOST_MATCHES, least_overlap) + 1)
    lengths = n - least_overlap + matches
    # All postings of the prefix are read; a candidate shows up in at least ``matches`` of them.
    best = int(np.argmin(read[lengths - 1] * (1 + VERIFY_COST / matches)))
    return int(lengths[best]), int(matches[best])


def _prefixes(size: int, percent: int, frequent: np.ndarray, counts: np.ndarray):
    """``frequent``: sorted shingles with their ``counts``."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, sets in _sets(batches, size):
            rows = []
            for doc, shingles in zip(docs, sets):
                n = len(shingles)
                if not n:
                    continue
                often = np.zeros(n, "int64")
                if len(frequent):
                    place = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                    often = np.where(frequent[place] == shingles, counts[place], 0)
                order = np.argsort(often, kind="stable")
                length, matches = best_prefix(often[order], n, -(-percent * n // 100))
                rows.append((doc, matches, shingles[order[:length]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64()))],
                names=["doc", "matches", "tokens"],
            )

    return prefixes


def _crossing(percent: int):
    """Pairs of documents in different components that share a shingle and may be similar by size and bitmap.

    Rows come sorted by token, first and second block; further columns: block, doc, n, matches,
    label, short bitmap.
    """

    def pairs(cell: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        block, doc, n, matches, label, short = cell
        second = block != block[0] if (block != block[0]).any() else np.ones(len(block), bool)
        for k in np.flatnonzero(~second if not second.all() else second):
            rest = np.flatnonzero(second & (label != label[k]) & ((doc > doc[k]) | ~second[k]))
            fits = np.minimum(n[rest], n[k]) * 100 >= np.maximum(n[rest], n[k]) * percent
            rest = rest[fits]
            if not len(rest):
                continue
            apart = np.bitwise_count(short[rest] ^ short[k]).sum(axis=1, dtype="int64")
            most = (n[rest] + n[k] - apart) // 2
            rest = rest[most * 100 >= (n[rest] + n[k] - most) * percent]
            low, high = np.minimum(doc[rest], doc[k]), np.maximum(doc[rest], doc[k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(low), pa.array(high), pa.array(np.minimum(matches[rest], matches[k]))], names=["a", "b", "asked"]
            )

    def crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[list[np.ndarray]] = []
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy() for c in batch.columns[:-1]]
            short = batch.column(8).flatten().to_numpy().view("uint64").reshape(batch.num_rows, -1)
            keys = np.stack([c.astype("int64") for c in columns[:3]], axis=1)
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
            for start, end in zip(bounds, bounds[1:]):
                if last is not None and (keys[start] != last).any():
                    yield from pairs([np.concatenate(c) for c in zip(*waiting)])
                    waiting = []
                last = keys[start]
                waiting.append([c[start:end] for c in (*columns[3:], short)])
        if waiting:
            yield from pairs([np.concatenate(c) for c in zip(*waiting)])

    return crossing


def _full_sets(size: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, sets in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["doc", "tokens"])

    return full


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_shingles and component_id.

    Two documents link when their sets of distinct ``size``-word shingles (A-Z as a-z, words parted
    by ASCII white space) share ``percent`` per cent of their union. component_id is the smallest
    key that links lead to, the document's own included. Documents with fewer words have one
    shingle of all of them; without words or text they have none and link with nothing. Keys are
    whole numbers; rows that repeat one are one document whose texts all count. Each row with a null
    key is a document of its own, and component_id is null where links lead to no other key.
    """
    texts, own_key = numbered(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body")))
    digests = written(texts.mapInArrow(_digest(size), "doc long, n long, sum long, `check` long, bits array<long>, short array<long>, frequent boolean"), "digests")
    known = digests.where(~F.col("frequent"))
    copies = known.where("n > 0").groupBy("n", "sum", "check").agg(F.min("doc").alias("first"))

    # The most frequent shingles, at most ORDERED of them.
    top = (
        digests.where("frequent").groupBy(F.col("sum").alias("token")).agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "token").limit(ORDERED).toPandas().sort_values("token")
    )
    frequent, counts = top["token"].to_numpy("int64"), top["n"].to_numpy("int64")

    firsts = copies.select(F.col("first").alias("doc"), "n").distinct()
    prefixes = (
        texts.mapInArrow(_prefixes(size, percent, frequent, counts), "doc long, matches int, tokens array<long>")
        .join(firsts, "doc")
        .select("doc", "n", "matches", F.explode("tokens").alias("token"))
    )
    with passing(prefixes, "postings") as postings:
        parts = [_shared(postings.where(F.pmod("token", F.lit(SHINGLE_PARTS)) == part)) for part in range(SHINGLE_PARTS)]
    shared = reduce(DataFrame.unionByName, parts)

    def fits(n: Column, other: Column) -> Column:
        """Sets whose sizes alone allow the similarity."""
        return F.least(n, other) * 100 >= F.greatest(n, other) * percent

    stars = (
        shared.where((F.col("doc") != F.col("leader")) & fits(F.col("n"), F.col("leader_n")))
        .select(F.col("leader").alias("a"), F.col("doc").alias("b"))
        .distinct()
    )
    links = _verified(texts, known, stars, size, percent)
    labels = connected_components(links)
    labelled = shared.join(labels, shared["doc"] == labels["node"], "left").select(
        "token", "doc", "n", "matches", F.coalesce("component", "doc").alias("label")
    )
    # Only shingles that documents of different components share are left. Their holders meet in
    # blocks, so that a shingle held by most documents is spread over many groups.
    spread = labelled.groupBy("token").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.ceil(F.count(F.lit(1)) / HOLDERS_PER_BLOCK).cast("int").alias("blocks")
    )
    apart = written(
        labelled.join(spread.where("low != high").select("token", "blocks"), "token")
        .select("token", "doc", "matches", "label", F.pmod(F.xxhash64("doc"), "blocks").cast("int").alias("block"), "blocks"),
        "apart",
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    held = apart.join(known.select("doc", "n", "short"), "doc").select("token", "doc", "n", "matches", "label", "block", other, "short")
    cell = [F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")]
    crossing = (
        held.select("token", *cell, "block", "doc", "n", "matches", "label", "short")
        .repartition("token", "first", "second")
        .sortWithinPartitions("token", "first", "second")
        .mapInArrow(_crossing(percent), "a long, b long, asked int")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("held"), F.min("asked").alias("asked"))
        .where("held >= asked")
        .select("a", "b")
    )
    others = _verified(texts, known, crossing, size, percent)
    grouped = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(others))

    first = known.join(copies, ["n", "sum", "check"], "left").select("doc", "n", F.coalesce("first", "doc").alias("first"))
    found = first.join(grouped, F.col("first") == F.col("node"), "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
    return found.select(own_key(key).alias(key), "n_shingles", own_key("component_id").alias("component_id"))


def _shared(postings: DataFrame) -> DataFrame:
    """The postings whose token has several, with its smallest document as ``leader`` and that one's size."""
    leaders = postings.groupBy("token").agg(F.min("doc").alias("leader"), F.min_by("n", "doc").alias("leader_n"), F.count(F.lit(1)).alias("held"))
    return written(postings.join(leaders.where("held > 1").drop("held"), "token"), "shared")


def _similar(overlap: Column, n: Column, other: Column, percent: int) -> Column:
    return overlap * 100 >= (n + other - overlap) * percent


def _verified(texts: DataFrame, known: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    Bitmaps rule most pairs out: two sets differ in at least as many shingles as bits, which bounds
    their overlap from above. Only documents of the pairs left are read in full.
    """
    width = F.least(F.size("bits_a"), F.size("bits_b"))

    def narrowed(bits: str) -> Column:
        """A bitmap of twice the width combined to the other's; sizes that differ more never link."""
        halves = F.zip_with(F.slice(bits, F.lit(1), width), F.slice(bits, width + 1, width), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > width, halves).otherwise(F.col(bits))

    apart = F.aggregate(
        F.zip_with(narrowed("bits_a"), narrowed("bits_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("long")),
        F.lit(0).cast("long"),
        lambda x, y: x + y,
    )
    most = F.floor((F.col("n_a") + F.col("n_b") - apart) / 2)
    possible = written(
        pairs.join(known.select(F.col("doc").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a")), "a")
        .join(known.select(F.col("doc").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b")), "b")
        .where(_similar(most, F.col("n_a"), F.col("n_b"), percent))
        .select("a", "b")
        .distinct(),
        "pairs",
    )
    involved = written(possible.select(F.col("a").alias("doc")).union(possible.select("b")).distinct(), "involved")
    sets = written(texts.join(involved, "doc", "left_semi").mapInArrow(_full_sets(size), "doc long, tokens array<long>"), "sets")
    overlap = F.size(F.array_intersect("left", "right"))
    return written(
        possible.join(sets.select(F.col("doc").alias("a"), F.col("tokens").alias("left")), "a")
        .join(sets.select(F.col("doc").alias("b"), F.col("tokens").alias("right")), "b")
        .where(_similar(overlap, F.size("left"), F.size("right"), percent))
        .select("a", "b"),
        "similar",
    )
