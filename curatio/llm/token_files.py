"""Token ids of documents as seekable files: one zstandard frame per document, then a seek table.

File layout, in order:

* one zstandard frame per document, holding its ids as little-endian unsigned 32-bit integers;
* a skippable frame (``0x184D2A50``) with the documents' ids as little-endian 64-bit integers;
  documents without an id come first in the file and have none here;
* a skippable frame (``0x184D2A5E``) with the seek table: per document frame its compressed size,
  its size and the low 32 bits of the XXH64 of its content, then the number of frames, a
  descriptor byte and the magic number ``0x8F92EAB1``.

Standard zstandard tools decompress such a file as one stream. A reader of single documents takes
the last bytes first, then only the frames it wants, and checks each against its checksum.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curatio.llm.encoding import WordEncoder, word_encoder
from curatio.llm.shared import open_store, release_memory

DOCUMENT_IDS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
WITH_CHECKSUMS = 0x80

ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")

MANIFEST = "file string, first_doc long, n_docs long, n_tokens long"
# Documents that one reading task decompresses.
DOCS_PER_READ = 20_000
MOST_READ_TASKS = 100_000


def write_token_files(docs: DataFrame, tokenizer: str, output: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encodes every text, appends ``end_id`` and writes the ids in ascending order of ``key``.

    Files follow each other in order of ``first_doc``; each holds one range of keys. ``output`` is
    a folder that executors can write to. Returns the manifest, one row per file, also stored as
    Parquet in ``output/manifest``: it alone says which files count, since a task that ran twice
    leaves a file that no row names. Rows with a null key come first. Null texts hold the end id alone; rows with equal keys are
    all written, ordered by text. No rows give an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        store, folder = open_store(output)
        name = f"tokens-{uuid.uuid4().hex}.zst"
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            n_docs, n_tokens = write_frames(out, encoded(encoder, first, batches, end_id))
        release_memory()
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "first_doc": first.column(0)[0].as_py(), "n_docs": n_docs, "n_tokens": n_tokens}],
            schema=pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("first_doc", "n_docs", "n_tokens"))]),
        )

    ordered = docs.select(F.col(key).cast("long"), text).repartitionByRange(key).sortWithinPartitions(key, text)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{output}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{output}/manifest")


def encoded(encoder: WordEncoder, first: pa.RecordBatch, rest: Iterable[pa.RecordBatch],
            end_id: int) -> Iterator[tuple[int, bytes]]:
    """Key and token bytes of each row, end id included."""
    end = struct.pack("<I", end_id)
    for part in chain([first], rest):
        for at in range(0, part.num_rows, 1000):
            some = part.slice(at, 1000)
            for doc, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist())):
                yield doc, ids + end


def write_frames(out, rows: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Writes one file, rows without a key first; returns its numbers of documents and of ids."""
    compress = zstandard.ZstdCompressor(level=3).compress
    docs, entries, size = [], [], 0
    for doc, content in rows:
        packed = compress(content)
        out.write(packed)
        docs.append(doc)
        entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        size += len(content)
    keys, table = np.array([doc for doc in docs if doc is not None], "<i8").tobytes(), np.array(entries, ENTRY).tobytes()
    out.write(HEADER.pack(DOCUMENT_IDS_MAGIC, len(keys)) + keys)
    footer = FOOTER.pack(len(docs), WITH_CHECKSUMS, SEEKABLE_MAGIC)
    out.write(HEADER.pack(SEEK_TABLE_MAGIC, len(table) + len(footer)) + table + footer)
    return len(docs), size // 4


class TokenFile:
    """Random access to the documents of one file, by position."""

    def __init__(self, source):
        """``source``: a seekable binary stream."""
        self.source = source
        end = source.seek(0, 2)
        n, _, magic = FOOTER.unpack(self._at(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table = end - FOOTER.size - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, n * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype="int64")])
        _, size = HEADER.unpack(self._at(int(self.starts[-1]), HEADER.size))
        keys = np.frombuffer(self._at(int(self.starts[-1]) + HEADER.size, size), "<i8").tolist()
        self.docs = [None] * (n - len(keys)) + keys

    def _at(self, start: int, size: int) -> bytes:
        self.source.seek(start)
        return self.source.read(size)

    def ids(self, position: int) -> np.ndarray:
        """Token ids of the document at ``position``; damaged content raises an error."""
        entry = self.entries[position]
        packed = self._at(int(self.starts[position]), int(entry["packed"]))
        content = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(entry["size"]))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {self.docs[position]} is damaged")
        return np.frombuffer(content, "<u4")


def read_token_files(spark: SparkSession, output: str) -> DataFrame:
    """Every document of the files in ``output``, read back and checked.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (unsigned crc32
    of its ids' bytes). Large files are read by several tasks, each only its own frames.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(output)
        for batch in batches:
            for part in batch.to_pylist():
                with store.open_input_file(f"{folder}/{part['file']}") as source:
                    tokens = TokenFile(source)
                    sizes = tokens.entries["size"].astype("int64") // 4
                    rows = slice(part["from"], part["from"] + DOCS_PER_READ)
                    starts = part["before"] + np.cumsum(sizes) - sizes
                    sums = [zlib.crc32(tokens.ids(k).tobytes()) for k in range(len(sizes))[rows]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (tokens.docs[rows], starts[rows], sizes[rows], sums)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    manifest = spark.read.schema(MANIFEST).parquet(f"{output}/manifest")
    # One row per file, so its running total is small.
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    parts = manifest.select("file", "n_docs", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")).select(
        "file", "before", F.explode(F.sequence(F.lit(0), F.col("n_docs") - 1, F.lit(DOCS_PER_READ))).alias("from")
    )
    # A fixed number of partitions, since the few rows here stand for much to read.
    tasks = min(max(parts.count(), 1), MOST_READ_TASKS)
    return parts.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
