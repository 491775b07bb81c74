"""Removal of every byte that lies in a long string occurring more than once in the corpus.

Sorting all suffixes of a corpus would write many times its size, so only sampled suffixes are
sorted out and all others are induced from them. A suffix is sampled if the hash of its first GRAM
bytes is the least of some window as long as the strings sought; equal strings hold equal samples at
equal places. Samples whose first bytes are unique are done. The others carry the context in which
strings through them can lie:

* contexts that occur twice settle all strings in them at once;
* one of each distinct context is compared with the others that share its sample: its strings are
  divided into parts, and parts are settled in the same way, by what all strings of a part have in
  common and by all that they reach;
* what is left are strings across the ends of repeated passages, compared one by one.

Every step counts equal hashes, so that no group of copies, however large, meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.shared import numbered, passing, written
from curatio.llm.shingles import BASE, INVERSE, mixed, powers

GRAM = 50
# Parts into which the strings through a sample are divided.
PARTS = 12
# Bytes of texts handled together; a longer text is handled alone.
BYTES_AT_ONCE = 1 << 20

BYTE_VALUES = mixed(np.arange(256, dtype="uint64") + BASE)


class Hashed:
    """Hashes of any stretches of some bytes, from one running polynomial sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), dtype="uint64")])
        self.shift = powers(INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start])


def samples(hashed: Hashed, n: int, length: int) -> np.ndarray:
    """Places whose gram has the least hash (the first of equal ones) in some string of ``length`` bytes."""
    places = np.arange(n - GRAM + 1)
    if len(places) <= length - GRAM:
        return places[:0]
    least = (hashed.of(places, places + GRAM) >> np.uint64(32) << np.uint64(32)) | places.astype("uint64")
    width, wanted = 1, length - GRAM + 1
    while width < wanted:  # least of windows twice as wide, up to the width wanted
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    found = (least & np.uint64(0xFFFFFFFF)).astype("int64")
    return found[np.flatnonzero(np.diff(found, prepend=-1))]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Rows of keys and UTF-8 texts, few enough at once."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for *key, text in zip(*(c.to_pylist() for c in batch.columns)):
            raw = (text or "").encode("utf-8", "surrogatepass")
            if size + len(raw) > BYTES_AT_ONCE and texts:
                yield keys, texts
                keys, texts, size = [], [], 0
            keys.append(key)
            texts.append(raw)
            size += len(raw)
    if texts:
        yield keys, texts


def _reach(place, start, end, length: int):
    """Fewest and most bytes that a string through the sample at ``place`` has before it, in a text from start to end."""
    return np.maximum(0, length - (end - place)), np.minimum(length - GRAM, place - start)


def _find_samples(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in _groups(batches):
            data = np.frombuffer(b"".join(texts), "uint8")
            hashed, bounds = Hashed(data), np.cumsum([0] + [len(t) for t in texts])
            place = samples(hashed, len(data), length)
            owner = np.searchsorted(bounds, place, side="right") - 1
            start, end = bounds[owner], bounds[owner + 1]
            fewest, most = _reach(place, start, end, length)
            good = (place + GRAM <= end) & (fewest <= most)
            place, owner, start, fewest, most = (x[good] for x in (place, owner, start, fewest, most))
            context = hashed.of(place - most, place + length - fewest) ^ mixed((most * length + fewest).astype("uint64"))
            docs = np.array([k[0] for k in keys], "int64")
            columns = (docs[owner], place - start, hashed.of(place, place + GRAM).view("int64"), context.view("int64"), place - most - start, place + length - fewest - start)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "place", "gram", "context", "from", "to"])

    return find


def _cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each context; rows: doc, its contexts (place, from, to, single), text."""
    for batch in batches:
        for doc, contexts, text in zip(*(c.to_pylist() for c in batch.columns)):
            raw = (text or "").encode("utf-8", "surrogatepass")
            columns = zip(*[(doc, c["place"], c["from"], c["single"], raw[c["from"] : c["to"]]) for c in contexts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
                names=["doc", "place", "from", "single", "bytes"],
            )


def _hash_parts(length: int, expand: bool):
    """Hash of what each part of a context's strings share; with ``expand``, of each string in a given part.

    Rows: doc, place, from, single, bytes, and the part if ``expand``.
    """
    edges = np.linspace(0, length - GRAM + 1, PARTS + 1).astype("int64")

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                doc, place, start = (part.column(k).to_numpy() for k in range(3))
                raw = part.column(4).to_pylist()
                ends = np.cumsum([len(r) for r in raw])
                begins = np.concatenate([[0], ends[:-1]]).astype("int64")
                hashed, middle = Hashed(np.frombuffer(b"".join(raw), "uint8")), begins + place - start
                fewest, most = _reach(middle, begins, ends, length)
                rows = np.arange(len(doc))
                parts = [part.column(5).to_numpy()] if expand else [np.full(len(doc), q) for q in range(PARTS)]
                for part_no in parts:
                    low, high = np.maximum(fewest, edges[part_no]), np.minimum(most, edges[part_no + 1] - 1)
                    if expand:
                        counts = np.maximum(0, high - low + 1)
                        row = np.repeat(rows, counts)
                        before = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                        first = middle[row] - before
                        columns = (doc[row], (place[row] - before), hashed.of(first, first + length).view("int64"))
                        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), part.column(3).take(pa.array(row))], names=["doc", "start", "hash", "single"])
                    else:
                        row = rows[low <= high]
                        low, high, part_no = low[row], high[row], part_no[row]
                        shared = hashed.of(middle[row] - edges[part_no], middle[row] + length - edges[part_no + 1] + 1)
                        reached = hashed.of(middle[row] - high, middle[row] + length - low)
                        columns = (
                            doc[row], place[row], part_no.astype("int32"),
                            (shared ^ mixed(part_no.astype("uint64"))).view("int64"),
                            (reached ^ mixed((high * length + low).astype("uint64"))).view("int64"),
                            place[row] - high, place[row] + length - low,
                        )
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, columns), part.column(3).take(pa.array(row))],
                            names=["doc", "place", "part", "shared", "reached", "from", "to", "single"],
                        )

    return hash_parts


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows: doc, text, repeated stretches (from, to)."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows = []
            for doc, text, stretches in zip(*(c.to_pylist() for c in part.columns)):
                raw = (text or "").encode("utf-8", "surrogatepass")
                if not stretches:
                    rows.append((doc, len(raw), 0, 0, raw))
                    continue
                edges = np.array([(s["from"], s["to"]) for s in stretches])
                depth = np.bincount(edges[:, 0], minlength=len(raw) + 1) - np.bincount(edges[:, 1], minlength=len(raw) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                kept = np.frombuffer(raw, "uint8")[~gone].tobytes()
                rows.append((doc, len(raw), int(gone.sum()), int((np.diff(gone.astype("int8"), prepend=0) == 1).sum()), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc", "n_bytes", "n_removed", "n_spans", "kept"]
            )


def _settle(rows: DataFrame, shared: str, reached: str, place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Splits rows by how much of what surrounds them recurs.

    Returns the stretches (doc, from, to) of single rows whose whole reach recurs, and one row per
    distinct reach where several have the same shared part: ``place`` columns and ``single``,
    whether the row stands for itself alone and is still to be judged.
    """
    again = rows.groupBy(shared).count().where("count > 1").select(shared)
    repeated = written(rows.join(again, shared, "left_semi"), "repeated")
    distinct = written(
        repeated.groupBy(shared, reached).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*place, "single")).alias("first")), "distinct"
    )
    settled = repeated.where("single").join(distinct.where("n > 1").select(shared, reached), [shared, reached], "left_semi")
    differing = distinct.groupBy(shared).count().where("count > 1").select(shared)
    left = distinct.join(differing, shared, "left_semi")
    single = (F.col("first.single") & (F.col("n") == 1)).alias("single")
    return settled.select("doc", "from", "to"), left.select(*[f"first.{c}" for c in place], single)


def remove_repeated(docs: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are UTF-8 bytes (null: empty) and strings never cross documents; a string counts as
    repeated within one document as well, and overlaps count. Returns ``key``, n_bytes, n_removed,
    n_spans (unbroken stretches removed) and kept (the remaining bytes, which may end inside a
    character). ``key`` tells documents apart and is a whole number; each row with a null key is a
    document of its own. ``length`` is more than GRAM + PARTS.
    """
    texts, own_key = numbered(docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("body")))
    samples_of_texts = texts.mapInArrow(_find_samples(length), "doc long, place long, gram long, context long, `from` long, `to` long")
    with passing(samples_of_texts, "samples") as sampled:
        settled, contexts = _settle(sampled.withColumn("single", F.lit(True)), "gram", "context", ["doc", "place", "from", "to"])
    wanted = contexts.groupBy("doc").agg(F.collect_list(F.struct("place", "from", "to", "single")).alias("contexts"))
    contexts_cut = (
        wanted.join(texts, "doc").select("doc", "contexts", "body")
        .mapInArrow(_cut_contexts, "doc long, place long, `from` long, single boolean, bytes binary")
    )
    with passing(contexts_cut, "cut") as cut:
        parts_of_contexts = cut.mapInArrow(
            _hash_parts(length, False),
            "doc long, place long, part int, shared long, reached long, `from` long, `to` long, single boolean",
        )
        with passing(parts_of_contexts, "parts") as parts:
            settled_parts, open_parts = _settle(parts, "shared", "reached", ["doc", "place", "part"])
        strings_of_parts = (
            cut.drop("single").join(open_parts, ["doc", "place"]).select("doc", "place", "from", "single", "bytes", "part")
            .mapInArrow(_hash_parts(length, True), "doc long, start long, hash long, single boolean")
        )
        with passing(strings_of_parts, "strings") as strings:
            spot = F.struct("doc", "start")
            twice = strings.groupBy("hash").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).where("low != high").select("hash")
            found = written(strings.where("single").join(twice, "hash", "left_semi").select("doc", "start"), "found")
    found = found.select("doc", F.col("start").alias("from"), (F.col("start") + length).alias("to"))
    stretches = written(
        settled.union(settled_parts).union(found).groupBy("doc").agg(F.collect_set(F.struct("from", "to")).alias("stretches")), "stretches"
    )
    return (
        texts.join(stretches, "doc", "left").select("doc", "body", "stretches")
        .mapInArrow(_remove, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
        .select(own_key("doc").alias(key), "n_bytes", "n_removed", "n_spans", "kept")
    )
