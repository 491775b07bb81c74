"""Near words and usual forms, against a plain comparison of all pairs. All words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from curatio.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one letter inserted, deleted or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


@pytest.fixture(scope="module")
def uses() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(900)]
    words += ["x" * 30_000, "x" * 30_001, "x" * 30_002, "y" * 7, "y" * 8, "ab" * 5, "short"]
    found = [w for w in words for _ in range(int(1.6 ** rng.randint(0, 14)))]
    chain = [("grounded", 2000), ("groundet", 150), ("groundett", 12), ("groundettt", 1), ("groundettz", 2)]
    return found + [w for w, n in chain for _ in range(n)] + ["x" * 30_000] * 2 + ["x" * 30_001] * 30 + [None, "", "únicode-no"]


def test_groups_larger_than_a_slice(uses, monkeypatch):
    """One group of words in several batches, compared part by part."""
    monkeypatch.setattr(spelling, "SLICE_WORDS", 64)
    words = sorted({w for w in uses if w and len(w) < 100})
    table = pa.table({"key": [5] * len(words), "word": words, "n": [1] * len(words)})
    pairs = [pair for batch in spelling.near_words(table.to_batches(max_chunksize=150)) for pair in zip(*batch.to_pydict().values())]
    assert sorted(pairs) == sorted((a, b, 1) for a in words for b in words if near(a, b))


def test_equals_all_pairs(spark, uses):
    counts = {w: n for w, n in Counter(w for w in uses if w and len(w) >= 7).items() if n >= 2}
    forms, want = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if abs(len(w) - len(word)) < 2 and near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        want[word] = [forms[word], None, n, len(others), counts[forms[word]] if forms[word] else None]
    for word, row in want.items():
        row[1] = word
        while forms[row[1]]:
            row[1] = forms[row[1]]
    rows = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in uses], "word string, n int").repartition(4)).collect()
    assert len(rows) == len(want)
    assert {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in rows} == want
    assert want["groundett"][1] == "grounded"


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Schön-WETTERLAGE, ÉTRANGER étranger; abcdefg1hijklmno", "old"), (2, None, None), (3, "", None)], "doc_id long, text string, word string")
    rows = [(r.doc_id, r.word) for r in spelling.word_uses(docs).collect()]
    assert rows == [(1, "wetterlage"), (1, "Étranger"), (1, "étranger"), (1, "abcdefg"), (1, "hijklmno")]
    assert spelling.spelling_variants(spelling.word_uses(docs.limit(0))).count() == 0
