"""From landed loan pages to the released dataset: hand-worked pages, and whole tables against plain Python."""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from curatio.plans import loans
from tests.conftest import data_root

PAGES = "page_id long, request_id long, media_type string, year int, library string, page_limit int, page_offset int, fetched_at int, http_status int, body string"


def page(number: int, request: int, offset: int, titles: list, total: int | None, status: int = 200, limit: int = 2, cut: int | None = None) -> tuple:
    """A landed page made up for the test; ``cut`` breaks its body off."""
    records = [{"titre": t, "nbre_de_prets": 12, "new_field": 1} if t else None for t in titles]
    body = json.dumps({"total_count": total, "results": records} if total is not None else {"results": records})
    return number, request, "films", 2024, "CEN", limit, offset, number, status, body[:cut]


def key(name: str | None) -> str:
    """Letters and decimal digits of a name, without case and accents."""
    return "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def preferred(names: Counter) -> dict[str, str]:
    groups = defaultdict(list)
    for name in names:
        if key(name):
            groups[key(name)].append(name)
    return {name: min(group, key=lambda n: (-names[n], n)) for group in groups.values() for name in group}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_authors_and_release_match_plain_python(spark, name):
    folder = os.path.join(data_root(), name)
    stored = loans.loans(spark, folder).select(*loans.LOANS_COLUMNS).collect()
    records = loans.loan_page_records(spark, folder)
    names = Counter(r.author for r in stored) + Counter(r.auteur for r in records.collect())
    best = preferred(names)
    sizes = Counter(key(n) for n in best)
    found = {r.author: (r.preferred_author, r.occurrences, r.spellings) for r in loans.loans_author_matching(spark, folder).collect()}
    assert found == {n: (p, names[n], sizes[key(n)]) for n, p in best.items()}
    assert any(n != p for n, p in best.items())

    cleaned = loans.fetch_clean_of(records.withColumnRenamed("request_id", "record_id")).select("record_id", *loans.LOANS_COLUMNS).collect()
    rows = [(-1, *r) for r in stored] + [tuple(r) for r in cleaned]
    best, items = preferred(Counter(r[4] for r in rows)), {}
    for request, year, count, title, author, *rest in rows:
        item = (year, title, best.get(author, author), *rest)
        items[item] = max(items.get(item, (-2, -1)), (request, count))
    released = [tuple(r) for r in loans.loans_dataset_release(spark, folder).collect()]
    assert sorted(released, key=str) == sorted(((i[0], n, *i[1:]) for i, (_, n) in items.items()), key=str)


def test_written_release(spark, scratch_dir):
    folder = os.path.join(data_root(), "odd")
    reports = loans.run_dataset_release(spark, f"{folder}/library_loans.parquet", f"{folder}/loan_pages.parquet", f"{scratch_dir}/v2")
    rows = spark.read.parquet(f"{scratch_dir}/v2/loans.parquet")
    assert spark.read.json(f"{scratch_dir}/v2/metadata.json").first().row_count == rows.count() == loans.loans_dataset_release(spark, folder).count()
    assert reports["incomplete"].where("landed >= expected").count() == 0
    assert {r.outcome for r in reports["repairs"].collect()} <= {"valid", "repaired", "unrepairable"}
    with pytest.raises(ValueError, match="never writes over"):
        loans.run_dataset_release(spark, scratch_dir, "", scratch_dir)
