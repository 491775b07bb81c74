"""Paged HTTP APIs read as Spark data sources, one input partition per key.

Two paging styles are supported:

* **cursor paging** (the gauge API): per station, ask for up to ``page_size`` records from a date
  cursor, until a page is not full. A full page may end inside a day, so its last day is left out
  and the next page starts from it.
* **offset paging** (the loans API): per (media type, year), ask for ``limit`` records at growing
  offsets until the reported ``total_count``, or an empty page where none is reported. The API
  refuses offsets from ``max_offset`` on, so a larger key is read value by value of a further field.

The network call is a pluggable *fetcher*: a function of a parameter dict returning
``(http_status, body_text)``. The sources emit the same rows the landing tables hold
(``gauge_pages`` and ``loan_fetches``), so the parsing jobs apply unchanged. Failed requests are
repeated ``retries`` times. A key that cannot be read in full fails its task: no part of a key is
ever taken for the whole.

Each key is read sequentially inside its task; keys run in parallel across the cluster.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

Fetcher = Callable[[dict], tuple[int, str]]

GAUGE_PAGES_SCHEMA = (
    "page_id long, station_code string, cursor_date string, page_no int, fetched_at timestamp, "
    "http_status int, body string"
)
LOAN_FIELDS = ["annee", "nbre_de_prets", "titre", "auteur", "editeur", "indice", "bib", "cote", "cat_1", "cat_2"]
# Fields that split a key too large for the API's offsets, coarse ones first.
SPLIT_FIELDS = ("bib", "cat_1", "cat_2", "indice", "auteur", "titre")
LOAN_FETCHES_SCHEMA = (
    "record_id long, media_type string, fetched_at timestamp, page_offset int, total_count int, "
    + ", ".join(f"{f} string" for f in LOAN_FIELDS)
)


def stable_id(*parts) -> int:
    """A 63-bit identifier that depends only on ``parts`` (the same on every retry of a task)."""
    digest = hashlib.blake2b("\x1f".join(str(p) for p in parts).encode("utf-8"), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def _day(record) -> dt.date | None:
    value = record.get("date_obs_elab") if isinstance(record, dict) else None
    try:
        return dt.date.fromisoformat(value[:10]) if isinstance(value, str) else None
    except ValueError:
        return None


def cursor_pages(fetcher: Fetcher, station: str, start: dt.date, as_of: dt.date, page_size: int = 20000,
                 retries: int = 1):
    """Landed-page tuples for one station, following the date cursor; nothing when ``start`` is not before ``as_of``."""
    if start >= as_of:
        return
    cursor, page_no, full = start, 0, True
    while full:
        params = {"code_station": station, "date_debut_obs_elab": cursor.isoformat(), "size": page_size}
        next_cursor = cursor
        for attempt in range(retries + 1):
            status, body = fetcher(params)
            fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            if status == 200:
                page = json.loads(body) or {}
                records = page.get("data") or []
                full = len(records) >= page_size
                if full:
                    next_cursor = max((d for d in map(_day, records) if d), default=cursor)
                    if next_cursor <= cursor:
                        raise RuntimeError(f"station {station} has more than {page_size} records from {cursor} on one day")
                    body = json.dumps(page | {"data": [r for r in records if _day(r) != next_cursor]})
            yield (stable_id(station, cursor, page_no, attempt), station, cursor.isoformat(), page_no, fetched,
                   status, body)
            if status == 200:
                break
        else:
            raise RuntimeError(f"gauge API answered {status} for station {station} from {cursor}")
        cursor = next_cursor
        page_no += 1


def _answer(fetcher: Fetcher, params: dict, retries: int) -> dict:
    for _ in range(retries + 1):
        status, body = fetcher(params)
        if status == 200:
            return json.loads(body) or {}
    raise RuntimeError(f"loans API answered {status} for {params}")


def offset_records(fetcher: Fetcher, media_type: str, year: int, limit: int = 100, max_offset: int = 10000,
                   retries: int = 1, equals: dict | None = None, split_fields: Sequence[str] = SPLIT_FIELDS):
    """Raw record tuples for one (media type, year), following offsets.

    ``equals`` narrows the key to records with these field values (None: the field is missing). A
    key that reaches ``max_offset`` is read once per value of the first of ``split_fields``, and
    these parts may be split again by the next ones. The values come from a request with
    ``group_by``, whose results hold each value of that field once.
    """
    equals = equals or {}
    key = {"media_type": media_type, "year": year, "equals": equals}
    rows: list[tuple] = []  # never more than max_offset and one page
    total = None
    while len(rows) < max_offset:
        offset = len(rows)
        page = _answer(fetcher, {**key, "limit": limit, "offset": offset}, retries)
        total = page.get("total_count")
        if total is not None and total > max_offset:
            break
        fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        results = page.get("results") or []
        for i, rec in enumerate(results):
            values = [rec.get(f) for f in LOAN_FIELDS]
            rows.append((stable_id(media_type, year, *equals.items(), offset, i), media_type, fetched, offset, total,
                         *[None if v is None else str(v) for v in values]))
        if total is not None and len(rows) >= total or total is None and not results:
            yield from rows
            return
        if not results:
            raise RuntimeError(f"loans API gave {len(rows)} of {total} records for {key}")
    if not split_fields:
        raise RuntimeError(f"loans API offset limit reached for {key}")
    field, *further = split_fields
    read = 0
    for group in _answer(fetcher, {**key, "group_by": field}, retries).get("results") or []:
        for row in offset_records(fetcher, media_type, year, limit, max_offset, retries,
                                  equals | {field: group.get(field)}, further):
            read += 1
            yield row
    if read < (total or len(rows)):
        raise RuntimeError(f"loans API gave {read} of {total or len(rows)} records for {key}, split by {field}")


def gauge_pages_source(fetcher: Fetcher, page_size: int = 20000, retries: int = 1):
    """A data source class ``gauge_api`` whose partitions are stations.

    Options: ``plan``, JSON ``{"station": "yyyy-MM-dd start", ...}``; ``as_of`` (``yyyy-MM-dd``).
    """
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class StationPartition(InputPartition):
        def __init__(self, station: str, start: str):
            super().__init__(station)
            self.station, self.start = station, start

    class GaugeApiReader(DataSourceReader):
        def __init__(self, options):
            self.plan = json.loads(options.get("plan", "{}"))
            self.as_of = dt.date.fromisoformat(options.get("as_of", dt.date.today().isoformat()))

        def partitions(self):
            return [StationPartition(s, d) for s, d in sorted(self.plan.items())]

        def read(self, partition):
            yield from cursor_pages(fetcher, partition.station, dt.date.fromisoformat(partition.start), self.as_of,
                                    page_size, retries)

    class GaugeApiSource(DataSource):
        @classmethod
        def name(cls):
            return "gauge_api"

        def schema(self):
            return GAUGE_PAGES_SCHEMA

        def reader(self, schema):
            return GaugeApiReader(self.options)

    return GaugeApiSource


def loan_records_source(fetcher: Fetcher, limit: int = 100, max_offset: int = 10000, retries: int = 1):
    """A data source class ``loans_api`` whose partitions are (media type, year) pairs.

    Option: ``plan``, JSON ``[["imprimes", 2024], ...]``.
    """
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class YearPartition(InputPartition):
        def __init__(self, media_type: str, year: int):
            super().__init__(f"{media_type}:{year}")
            self.media_type, self.year = media_type, year

    class LoansApiReader(DataSourceReader):
        def __init__(self, options):
            self.plan = [tuple(p) for p in json.loads(options.get("plan", "[]"))]

        def partitions(self):
            return [YearPartition(m, int(y)) for m, y in sorted(self.plan)]

        def read(self, partition):
            yield from offset_records(fetcher, partition.media_type, partition.year, limit, max_offset, retries)

    class LoansApiSource(DataSource):
        @classmethod
        def name(cls):
            return "loans_api"

        def schema(self):
            return LOAN_FETCHES_SCHEMA

        def reader(self, schema):
            return LoansApiReader(self.options)

    return LoansApiSource


def read_gauge_api(spark: SparkSession, fetcher: Fetcher, plan: DataFrame, as_of: dt.date, **kwargs) -> DataFrame:
    """Fetch pages for the stations of ``plan`` (``station_code``, ``start_date`` rows needing an update).

    The plan has one row per station (bounded by the station count), so it is collected to set
    up the partitions.
    """
    rows = plan.where("update_needed AND station_code IS NOT NULL").select("station_code", "start_date").collect()
    spark.dataSource.register(gauge_pages_source(fetcher, **kwargs))
    return (
        spark.read.format("gauge_api")
        .option("plan", json.dumps({r["station_code"]: r["start_date"].isoformat() for r in rows}))
        .option("as_of", as_of.isoformat())
        .load()
    )


def read_loans_api(spark: SparkSession, fetcher: Fetcher, plan: DataFrame, **kwargs) -> DataFrame:
    """Fetch records for the (media type, year) rows of ``plan`` (bounded by categories x years)."""
    rows = plan.select("media_type", "year").collect()
    spark.dataSource.register(loan_records_source(fetcher, **kwargs))
    return spark.read.format("loans_api").option("plan", json.dumps([[r[0], r[1]] for r in rows])).load()
