"""Dialogue branches and rarity classes on hand-worked rows."""

from __future__ import annotations

import math

from curatio.plans import dialogue, lexicon


def test_branches_are_numbered_after_empty_parts_are_dropped(spark):
    def line(signature, text, more):
        return tuple({"signature": signature, "text_content": text, "additional_content": more, "formID": "1"}.get(c)
                     for c in dialogue.DIALOGUE_COLUMNS)

    rows = [line("INFO", "Yes. | |No. ", "unused"), line("INFO", "Yes. | |No. ", "unused"),
            line("MESG", "unused", "[Leave]"), line("INFO", None, "unused"), line("NPC_", "a|b", "a|b"), line(None, "a", "a")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in dialogue.DIALOGUE_COLUMNS))
    got = dialogue.branches_of(df).select("kind", "branch_no", "branches", "branch_text").collect()
    assert sorted(map(tuple, got)) == [("button", 1, 1, "[Leave]"), ("response", 1, 2, "Yes."), ("response", 2, 2, "No.")]


def write_entries(spark, folder, rows):
    df = spark.createDataFrame(rows, "frequency_index double, definitions string, gender string, word string")
    df.write.parquet(f"{folder}/lexicon_entries.parquet")
    return str(folder)


def test_rarity_classes(spark, tmp_path):
    rows = [(0.0, "a|b", "m", "u"), (1.0, None, "m", "v"), (3.0, "a", "f", "w"), (4.0, "a| |b|c", None, "x"),
            (math.nan, "a", "f", "y"), (None, "a", "f", "z")]
    got = {r["rarity"]: r for r in lexicon.lexicon_senses_by_rarity(spark, write_entries(spark, tmp_path, rows)).collect()}
    assert {k: (r["lower"], r["upper"], r["entries"], r["percentage"], r["outliers"]) for k, r in got.items()} == {
        "very rare": (0.0, 1.0, 1, 25.0, 0), "rare": (1.0, 2.0, 1, 25.0, 0), "scarce": (2.0, 3.0, 0, 0.0, 0),
        "uncommon": (3.0, 4.0, 2, 50.0, 0)}
    assert got["scarce"]["median"] is None
    assert math.isclose(got["uncommon"]["median"], (math.log(2) + math.log(4)) / 2)
    assert math.isclose(got["uncommon"]["upper_whisker"], math.log(4))


def test_equal_and_missing_frequencies(spark, tmp_path):
    equal = write_entries(spark, tmp_path / "equal", [(2.0, "a", "m", "u"), (2.0, "b", "f", "v")])
    assert {r["rarity"]: r["entries"] for r in lexicon.lexicon_senses_by_rarity(spark, equal).collect()} == {
        "very rare": 0, "rare": 0, "scarce": 0, "uncommon": 2}
    assert {(r["quintile"], r["lower"], r["upper"]) for r in lexicon.lexicon_frequency_quintiles(spark, equal).collect()} == {
        (1, 2.0, 2.0)}
    missing = write_entries(spark, tmp_path / "missing", [(None, "a", "m", "u")])
    for job in (lexicon.lexicon_senses_by_rarity, lexicon.lexicon_frequency_quintiles, lexicon.lexicon_rarest_words):
        assert job(spark, missing).count() == 0
