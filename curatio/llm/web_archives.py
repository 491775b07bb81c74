"""Web pages as WARC archives, written by many tasks with the same bytes on every run.

Pages are sorted into ranges of their ids; each range is written in order to files that end once
their compressed size reaches a limit. Each record is a gzip member of its own. A payload that
several pages share is stored once, and the other pages refer to it.

Tasks write under names that no one else uses. Only when all are done do the files of successful
tasks get their final names, and last comes the manifest, which alone says what an archive holds.
So a lost executor or a stopped run leaves nothing that a reader takes for data.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.llm.shared import open_store

# Shorter payloads are stored again: a reference takes about as much room.
LEAST_SHARED_BYTES = 1000
ROLL_BYTES = 1_000_000_000
# A payload held by very many pages is looked up in so many places.
LOOKUP_PARTS = 16

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "file string, draft string, records long, compressed_bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")
# Bytes of payload handed to Spark at once.
BATCH_BYTES = 16_000_000


def record_id(page: int) -> str:
    """A custom UUID (version 8) that holds the page's id in its first and last four bytes."""
    digits = f"{page % 2**64:016x}"
    return f"<urn:uuid:{digits[:8]}-0000-8000-8000-0000{digits[8:]}>"


def page_of(record: str | None) -> int | None:
    """The page's id in a record's id; null for records that stand for no numbered page."""
    if not record or record[24:28] != "8000":
        return None
    return int.from_bytes(bytes.fromhex(record[10:18] + record[-9:-1]), signed=True)


def digest_field(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member without a time stamp. Fields without a value are left out."""
    fields = fields | {"WARC-Block-Digest": digest_field(block), "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    member = zlib.compressobj(wbits=31)
    return member.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + member.flush()


def page_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str, name: str) -> bytes:
    """The record of one page. ``name`` identifies it if it has no id."""
    shared = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record(
        {
            "WARC-Type": "revisit" if shared else "response",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>" if page is None else record_id(page),
            "WARC-Date": date,
            # Line ends and spaces would break the field.
            "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
            "WARC-Profile": SAME_PAYLOAD if shared else None,
            "WARC-Refers-To": record_id(refers_to) if shared else None,
            "WARC-Payload-Digest": digest_field(payload),
            "Content-Type": "application/http; msgtype=response",
        },
        http if shared else http + payload,
    )


def shared_payloads(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Page, digest and refers_to of each page whose payload a page of a greater id holds too."""
    long = pages.where(F.octet_length("payload") >= least_bytes).select("page", "digest")
    holders = long.groupBy("digest").agg(F.max("page").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1 AND refers_to IS NOT NULL")
    holders = holders.select("digest", "refers_to", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_PARTS - 1))).alias("part"))
    part = F.pmod(F.xxhash64("page"), F.lit(LOOKUP_PARTS)).cast("int").alias("part")
    return long.select("page", "digest", part).join(holders, ["digest", "part"]).where("NOT page <=> refers_to").select("page", "digest", "refers_to")


def write_archives(pages: DataFrame, output: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_shared_bytes: int = LEAST_SHARED_BYTES, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Writes one WARC record per row of ``pages`` to ``output`` and returns the manifest.

    ``output`` is a folder that executors can write to and that holds no archive yet; ``date`` is
    when the pages were fetched, such as ``2026-01-31T00:00:00Z``. Of the pages with one payload of
    at least ``least_shared_bytes``, that of the greatest id holds it. The same rows give the same
    files if ``spark.sql.shuffle.partitions``, the number of ranges, stays the same.

    A null payload is empty and a null url left out. Rows without an id come first, and none refers
    to them. Rows of one id are all written, by payload and url. No rows give an archive without files.
    """
    spark = pages.sparkSession
    store, folder = open_store(output)
    if store.get_file_info(f"{folder}/manifest").type.name != "NotFound":
        raise FileExistsError(f"{output} already holds an archive")
    drafts = f"drafts-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(output)
        store.create_dir(f"{folder}/{drafts}", recursive=True)
        part, files, out, known = TaskContext.get().partitionId(), [], None, None
        for batch in batches:
            for page, digest, content, address, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if content is None:
                    known = page, digest, refers_to
                    continue
                if out is None:
                    name = f"pages-{part:05d}-{len(files):05d}.warc.gz"
                    files.append({"file": name, "draft": f"{drafts}/{uuid.uuid4().hex}", "records": 0, "compressed_bytes": 0})
                    out = store.open_output_stream(f"{folder}/{files[-1]['draft']}", compression=None)
                    about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", "WARC-Date": date,
                             "WARC-Filename": name, "Content-Type": "application/warc-fields"}
                    files[-1]["compressed_bytes"] += out.write(record(about, b"format: WARC File Format 1.1\r\n"))
                other = known[2] if known and known[:2] == (page, digest) else None
                packed = page_record(page, address, content, other, date, f"{name}/{files[-1]['records']}")
                out.write(packed)
                files[-1]["records"] += 1
                files[-1]["compressed_bytes"] += len(packed)
                if files[-1]["compressed_bytes"] >= roll_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(files, schema=FILE_ROWS)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(output)
        for batch in batches:
            for row in batch.to_pylist():
                # A task that runs again finds its files renamed.
                if store.get_file_info(f"{folder}/{row['draft']}").is_file:
                    store.move(f"{folder}/{row['draft']}", f"{folder}/{row['file']}")
            yield batch

    content = F.encode(F.coalesce(payload, F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"), content.alias("payload")).withColumn("digest", F.sha1("payload"))
    # A page's reference travels as a row of its own, without payload, and sorts just before the page.
    both = rows.unionByName(shared_payloads(rows, least_shared_bytes), allowMissingColumns=True)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = both.repartitionByRange(ranges, "page", "digest").sortWithinPartitions("page", "digest", "payload", "url")
    ordered.select("page", "digest", "payload", "url", "refers_to").mapInArrow(write, FILES).write.parquet(f"{output}/{drafts}/files")
    written = spark.read.schema(FILES).parquet(f"{output}/{drafts}/files")
    written.mapInArrow(publish, FILES).drop("draft").write.parquet(f"{output}/manifest")
    store.delete_dir(f"{folder}/{drafts}")
    return archive_files(spark, output)


FILE_ROWS = pa.schema([("file", pa.string()), ("draft", pa.string()), ("records", pa.int64()), ("compressed_bytes", pa.int64())])


def archive_files(spark: SparkSession, output: str) -> DataFrame:
    """The manifest: each file with its number of pages and its size."""
    return spark.read.schema("file string, records long, compressed_bytes long").parquet(f"{output}/manifest")


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record in a binary stream of gzip members."""
    with gzip.GzipFile(fileobj=source) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {version[:40]!r}")
            fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(lines.readline, b"\r\n"))
            block = lines.read(int(fields["Content-Length"]))
            if digest_field(block) != fields["WARC-Block-Digest"] or lines.read(4) != b"\r\n\r\n":
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            yield fields, block


def read_archives(spark: SparkSession, output: str) -> DataFrame:
    """Every page of the archive in ``output``, each record checked against its digest.

    Columns: page_id, url, record_type (``response`` or ``revisit``), refers_to (the page that
    holds the payload of a revisit), payload_digest (hexadecimal SHA-1) and payload_bytes of the
    full payload, and payload (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(output)
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [field.split()[0] for field in RECORDS.split(", ")]

        def batch_of(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)], names=names)

        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{folder}/{name}", compression=None) as source:
                    for fields, block in read_records(source):
                        if fields["WARC-Type"] == "warcinfo":
                            continue
                        head, _, content = block.partition(b"\r\n\r\n")
                        length = int(head.rpartition(b"Content-Length: ")[2])
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        full = fields["WARC-Type"] == "response"
                        rows.append((page_of(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                     page_of(fields.get("WARC-Refers-To")), digest, length, content if full else None))
                        size += len(block)
                        if size >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                yield batch_of(rows)

    files = archive_files(spark, output).select("file")
    return files.repartition(max(files.count(), 1)).mapInArrow(read, RECORDS)
