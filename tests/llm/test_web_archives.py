"""Archives of web pages, read back with the module and with plain gzip. All pages are made up for the test."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from curatio.llm.web_archives import page_of, read_archives, record_id, write_archives

DATE = "2026-01-31T00:00:00Z"
SCHEMA = "page_id long, url string, html string, digest string, part int"


@pytest.fixture(scope="module")
def pages():
    long, longer = "<p>né</p>" * 120, "<b>漢</b>" * 40_000
    texts = [long, longer, None, "", "short", "short", long, long + " ", longer, long, "a\r\n\r\nWARC/1.1\r\n", "x" * 999, "x" * 999, "x" * 1000, "x" * 1000]
    rows = [(k, f"http://a.example/{k}?q=é \r\nX: y", t, "clash", 1) for k, t in enumerate(texts)]
    return rows + [(-5, None, long, None, None), (None, "http://b.example", long, None, None), (None, None, None, None, None), (9, "again", long, None, None)]


def files_in(folder: str) -> dict[str, bytes]:
    return {f: open(os.path.join(folder, f), "rb").read() for f in sorted(os.listdir(folder)) if f.endswith(".gz")}


def test_round_trip(spark, pages, scratch_dir):
    manifest = write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), f"{scratch_dir}/a", DATE, roll_bytes=1500).collect()
    found = read_archives(spark, f"{scratch_dir}/a").collect()
    holder = {}
    for page, _, html, *_ in pages:
        if page is not None and len((html or "").encode()) >= 1000:
            holder[html] = max(page, holder.get(html, page))
    want = []
    for page, _, html, *_ in pages:
        content = (html or "").encode()
        other = holder.get(html) if holder.get(html) != page else None
        want.append((page, "response" if other is None else "revisit", other, hashlib.sha1(content).hexdigest(), len(content), content if other is None else None))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    files = files_in(f"{scratch_dir}/a")
    assert {m.file: m.compressed_bytes for m in manifest} == {name: len(content) for name, content in files.items()}
    assert sum(m.records for m in manifest) == len(pages) and len(files) > 8
    assert sorted(os.listdir(f"{scratch_dir}/a")) == ["manifest", *files]
    assert all(gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for content in files.values())


def test_same_rows_give_the_same_files(spark, pages, scratch_dir):
    for name, order in (("a", pages), ("b", pages[::-1])):
        write_archives(spark.createDataFrame(order, SCHEMA), f"{scratch_dir}/{name}", DATE)
    assert files_in(f"{scratch_dir}/a") == files_in(f"{scratch_dir}/b")
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(pages, SCHEMA), f"{scratch_dir}/a", DATE)


def test_damage_is_noticed(spark, scratch_dir):
    write_archives(spark.createDataFrame([(1, "u", "text", None, None)], SCHEMA), scratch_dir + "/a", DATE)
    name, content = next(iter(files_in(scratch_dir + "/a").items()))
    with open(f"{scratch_dir}/a/{name}", "wb") as out:
        out.write(gzip.compress(gzip.decompress(content).replace(b"text\r\n", b"tent\r\n")))
    with pytest.raises(Exception, match="is damaged"):
        read_archives(spark, scratch_dir + "/a").collect()


def test_empty_table_and_ids(spark, scratch_dir):
    assert write_archives(spark.createDataFrame([], SCHEMA), scratch_dir + "/a", DATE).count() == 0
    assert read_archives(spark, scratch_dir + "/a").count() == 0
    assert [page_of(record_id(k)) for k in (0, -1, 2**63 - 1, -(2**63))] == [0, -1, 2**63 - 1, -(2**63)]
