"""Paged API sources against a fake in-process API serving rows of the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from curatio.plans import gauge, loans
from curatio.sources import paged_api


def fake_gauge_api(records_by_station: dict[str, list[dict]]):
    """A stand-in for the gauge API, made up for the test: records at or after the cursor day."""

    def fetch(params):
        recs = [r for r in records_by_station.get(params["code_station"], [])
                if r["date_obs_elab"] >= params["date_debut_obs_elab"]]
        return 200, json.dumps({"data": recs[: params["size"]]})

    return fetch


def test_full_page_that_ends_inside_a_day():
    days = ["2026-01-01", "2026-01-02", "2026-01-02", "2026-01-02", "2026-01-03"]
    served = {"A": [{"date_obs_elab": d, "resultat_obs_elab": i} for i, d in enumerate(days)]}

    def read(size):
        pages = paged_api.cursor_pages(fake_gauge_api(served), "A", dt.date(2026, 1, 1), dt.date(2026, 2, 1), size)
        return [r["resultat_obs_elab"] for page in pages for r in json.loads(page[-1])["data"]]

    assert read(4) == read(5) == read(6) == [0, 1, 2, 3, 4]
    with pytest.raises(RuntimeError, match="one day"):
        read(3)


def fake_loans_api(records: list[dict], with_total: bool = True, max_offset: int = 10000):
    """A stand-in for the loans API, made up for the test: refuses offsets past its limit."""

    def fetch(params):
        recs = [r for r in records if all(r.get(f) == v for f, v in params["equals"].items())]
        if "group_by" in params:
            return 200, json.dumps({"results": [{params["group_by"]: v} for v in {r.get(params["group_by"]) for r in recs}]})
        if params["offset"] + params["limit"] > max_offset:
            return 400, ""
        page = {"results": recs[params["offset"]: params["offset"] + params["limit"]]}
        return 200, json.dumps(page | ({"total_count": len(recs)} if with_total else {}))

    return fetch


@pytest.mark.parametrize("with_total", [True, False])
def test_every_loan_record_comes_once(with_total):
    # Made up for the test: more records than the API's offsets reach, most of them in one branch.
    records = [{"titre": str(i), "bib": None if i % 50 == 0 else "AB" if i % 10 == 0 else "CD", "cat_1": "AE"[i % 2]}
               for i in range(12000)]
    for some in ([], records[:250], records[:300], records):
        rows = list(paged_api.offset_records(fake_loans_api(some, with_total), "imprimes", 2024))
        title = len(rows[0]) - len(paged_api.LOAN_FIELDS) + paged_api.LOAN_FIELDS.index("titre") if rows else 0
        assert sorted(int(r[title]) for r in rows) == list(range(len(some)))
        assert len({r[0] for r in rows}) == len(some)


def test_key_that_cannot_be_read_in_full_fails():
    same = [{"titre": "A"}] * 300
    with pytest.raises(RuntimeError, match="offset limit"):
        list(paged_api.offset_records(fake_loans_api(same, max_offset=200), "imprimes", 2024, max_offset=200))
    with pytest.raises(RuntimeError, match="answered 500"):
        list(paged_api.offset_records(lambda params: (500, ""), "imprimes", 2024))
    with pytest.raises(RuntimeError, match="answered 500"):
        list(paged_api.cursor_pages(lambda params: (500, ""), "A", dt.date(2026, 1, 1), dt.date(2026, 2, 1)))


def test_offset_paging_and_clean(spark):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    src = spark.read.parquet(os.path.join(folder, "loan_fetches.parquet")).where(F.col("annee").rlike("^[0-9]{4}$"))
    by_key: dict[tuple, list[dict]] = {}
    for r in src.orderBy("record_id").collect():
        by_key.setdefault((r["media_type"], int(r["annee"])), []).append({f: r[f] for f in paged_api.LOAN_FIELDS})

    def fetch(params):
        # A stand-in for the loans API, made up for the test.
        recs = by_key.get((params["media_type"], params["year"]), [])
        page = recs[params["offset"]: params["offset"] + params["limit"]]
        return 200, json.dumps({"total_count": len(recs), "results": page})

    plan = spark.createDataFrame([list(k) for k in by_key], "media_type string, year int")
    fetched = paged_api.read_loans_api(spark, fetch, plan, limit=7)
    assert fetched.count() == src.count()
    cleaned = loans.fetch_clean_of(fetched)
    assert cleaned.count() == loans.fetch_clean_of(src).count()
