"""Hand-worked cases on small tables that the tests build, including odd rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from curatio.operators import clean, profile, stats, timeseries
from curatio.plans import gauge, lexicon, loans
from curatio.sources import files

D = dt.date

READINGS_SCHEMA = (
    "location_code string, station_code string, record_date date, water_level_mm double, "
    "data_production_date timestamp, validation_status_code int, validation_status string, "
    "production_method_code int, production_method string, quality_code int, quality_assessment string, "
    "longitude double, latitude double, measure_code string"
)


def reading(station, day, level, status="Donnée validée", loc="L1"):
    return (loc, station, day, level, dt.datetime(2026, 1, 1), 3, status, 10, "Mesurée", 1, "Bonne", 2.3, 48.8, "HIXnJ")


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_update_start(spark, scratch_dir):
    empty = spark.createDataFrame([], READINGS_SCHEMA)
    row = gauge.update_start_of(empty).where(F.col("station_code").isNull()).first()
    assert row["update_needed"] and row["start_date"] == D(1900, 1, 1)
    stale = spark.createDataFrame([reading("ST1", D(2026, 1, d), 1.0) for d in range(10, 16)], READINGS_SCHEMA)
    row = gauge.update_start_of(stale, D(2026, 1, 20)).where(F.col("station_code").isNull()).first()
    assert row["update_needed"] and row["start_date"] == D(2026, 1, 16)
    current = spark.createDataFrame([reading("ST1", D(2026, 1, d), 1.0) for d in range(14, 20)], READINGS_SCHEMA)
    row = gauge.update_start_of(current, D(2026, 1, 20)).where(F.col("station_code").isNull()).first()
    assert not row["update_needed"] and row["start_date"] is None


def test_coerce_dates_and_numbers(spark):
    df = spark.createDataFrame([("2026-01-15", "5800.0"), ("2026-01-16", "5900"), ("not a date", "N/A"), (None, None)],
                               "d string, v string")
    out = clean.coerce_numbers(clean.coerce_dates(df, ["d"], to_day=True), ["v"]).collect()
    assert [r["d"] for r in out] == [D(2026, 1, 15), D(2026, 1, 16), None, None]
    assert [r["v"] for r in out] == [5800.0, 5900.0, None, None]


def test_record_key_and_new_rows(spark, scratch_dir):
    stored = [reading("ST1", D(2026, 1, 15), 5800.0), reading("ST1", D(2026, 1, 16), 5850.0),
              reading("ST1", D(2026, 1, 18), float("nan")), reading("ST2", D(2026, 1, 18), -12.5)]
    write_table(spark, scratch_dir, "gauge_readings", stored, READINGS_SCHEMA)
    keys = {r["record_key"] for r in gauge.gauge_record_key(spark, scratch_dir).collect()}
    assert keys == {"ST1_2026-01-15_5800.0", "ST1_2026-01-16_5850.0", None, "ST2_2026-01-18_-12.5"}
    incoming = spark.createDataFrame(
        [reading("ST1", D(2026, 1, 15), 5800.0), reading("ST1", D(2026, 1, 17), 5900.0),
         reading("ST2", D(2026, 1, 17), 6100.0), reading("ST1", D(2026, 1, 18), None),
         reading("ST1", D(2026, 1, 17), 5900.0)], READINGS_SCHEMA)
    new = gauge.new_rows_of(incoming, spark.read.parquet(os.path.join(scratch_dir, "gauge_readings.parquet")))
    got = sorted((r["station_code"], r["record_date"], r["water_level_mm"]) for r in new.collect())
    # NaN stored equals a null incoming level; repeats inside the batch survive.
    assert got == [("ST1", D(2026, 1, 17), 5900.0), ("ST1", D(2026, 1, 17), 5900.0), ("ST2", D(2026, 1, 17), 6100.0)]


def test_label_mapping_and_flag(spark, scratch_dir):
    rows = [reading("ST1", D(2026, 1, 1), 6000.0, "Donnée validée"), reading("ST1", D(2026, 1, 2), 6001.0, "DONNÉE BRUTE"),
            reading("ST1", D(2026, 1, 3), None, " Donnée brute "), reading("ST1", D(2026, 1, 4), float("nan"), None)]
    write_table(spark, scratch_dir, "gauge_readings", rows, READINGS_SCHEMA)
    labels = [r["validation_status"] for r in gauge.gauge_label_mapping(spark, scratch_dir).orderBy("record_date").collect()]
    assert labels == ["validated", "raw", " Donnée brute ", None]
    flags = [r["flood_alert"] for r in gauge.gauge_flood_flag(spark, scratch_dir).orderBy("record_date").collect()]
    assert flags == [False, True, False, False]


def test_alert_episodes_runs(spark):
    rows = [reading("ST1", D(2026, 1, d), 7000.0) for d in (1, 2, 2, 4)] + [reading("ST2", D(2026, 1, 3), 100.0)]
    runs = gauge.alert_episodes_of(spark.createDataFrame(rows, READINGS_SCHEMA))
    got = sorted((r["start_date"], r["days"]) for r in runs.collect())
    assert got == [(D(2026, 1, 1), 2), (D(2026, 1, 4), 1)]
    longest = timeseries.longest_runs(runs).collect()
    assert [(r["start_date"], r["days"]) for r in longest] == [(D(2026, 1, 1), 2)]


def test_interpolation_example(spark):
    df = spark.createDataFrame([("S", D(2020, 1, i + 1), 2020, v) for i, v in enumerate([None, 10.0, None, 30.0, None])],
                               "station_code string, day date, year int, level double")
    out = timeseries.interpolate_within(df, ["station_code", "year"], "day", "level").orderBy("day")
    assert [r["level"] for r in out.collect()] == [10.0, 10.0, 20.0, 30.0, 30.0]
    empty = spark.createDataFrame([("S", D(2021, 1, 1), 2021, None)], "station_code string, day date, year int, level double")
    assert timeseries.interpolate_within(empty, ["station_code", "year"], "day", "level").first()["level"] is None


@pytest.mark.parametrize("job", [gauge.gauge_stable_years, gauge.gauge_yearly_variability])
def test_yearly_spread_sends_no_calendar_to_executors(spark, scratch_dir, job):
    days = [D(1990, 1, 1), D(1990, 1, 3), D(2020, 6, 1), D(2020, 6, 2)]
    rows = [reading(f"S{k}", day, float(at)) for k in range(3) for at, day in enumerate(days)]
    write_table(spark, scratch_dir, "gauge_readings", rows, READINGS_SCHEMA)
    found = job(spark, scratch_dir)
    assert sorted((r["station_code"], r["year"]) for r in found.collect()) == [(f"S{k}", y) for k in range(3) for y in (1990, 2020)]
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_moments_example(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 9, 20)], "v double")
    row = df.agg(*stats.moment_aggs(F.col("v"))).first()
    assert row["skew"] == pytest.approx(1.490120, abs=1e-6)
    assert row["kurtosis"] == pytest.approx(1.895432, abs=1e-6)
    assert row["mode"] == 1.0


def test_gini_and_lorenz_example(spark, scratch_dir):
    schema = ("year int, nb_loans int, title string, author string, publisher string, classification string, "
              "library string, spine_label string, audience string, media_subtype string, media_type string")
    rows = [(2020, v, f"T{i}", "A", None, None, "CEN", None, "A", None, "imprimes") for i, v in enumerate([1, 1, 2, 5, 5, 9])]
    write_table(spark, scratch_dir, "library_loans", rows, schema)
    g = {r["scope"]: r["gini"] for r in loans.loans_title_gini(spark, scratch_dir).collect()}
    assert g["all"] == pytest.approx(0.398551, abs=1e-6) and g["imprimes"] == pytest.approx(0.398551, abs=1e-6)
    curve = loans.loans_lorenz_curve(spark, scratch_dir).orderBy("i").collect()
    assert [r["i"] for r in curve] == list(range(7))
    assert curve[-1]["value_share"] == pytest.approx(1.0)
    assert curve[2]["value_share"] == pytest.approx(2 / 23)


def test_missing_years_plan(spark, scratch_dir):
    schema = ("year int, nb_loans int, title string, author string, publisher string, classification string, "
              "library string, spine_label string, audience string, media_subtype string, media_type string")
    write_table(spark, scratch_dir, "library_loans", [(2020, 1, "T", "A", None, None, "CEN", None, "A", None, "films")], schema)
    probes = [("films", y, "ok", dt.datetime(2026, 1, 1)) for y in (2021, 2022, 2024)] + [("films", 2023, "empty", dt.datetime(2026, 1, 1))]
    write_table(spark, scratch_dir, "loan_availability", probes, "media_type string, year int, probe_status string, probed_at timestamp")
    got = sorted(tuple(r) for r in loans.loans_missing_years(spark, scratch_dir).collect())
    assert got == [("films", 2021), ("films", 2022)]


def test_fetch_repair_and_mojibake(spark, scratch_dir):
    schema = ("record_id long, media_type string, fetched_at timestamp, page_offset int, total_count int, annee string, "
              "nbre_de_prets string, titre string, auteur string, editeur string, indice string, bib string, cote string, "
              "cat_1 string, cat_2 string")
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, "imprimes", t, 0, 3, "2020", "5", "T", "-", "Au", "Pub", "Cl", "Lib", "Sp", "E"),
        (2, "imprimes", t, 0, 3, "2020", "12.0", "thâeãatre", "ãae", None, "", "CEN", "X", " E", "roman"),
        (3, "imprimes", t, 0, 3, "", "3", "T", "A", None, None, "CEN", None, "Cat. BB", None),
    ]
    write_table(spark, scratch_dir, "loan_fetches", rows, schema)
    out = {r["record_id"]: r for r in loans.loan_fetch_clean(spark, scratch_dir).collect()}
    assert set(out) == {1, 2}
    assert out[1]["repaired"] and out[1]["author"] == "Au" and out[1]["audience"] == "E" and out[1]["media_subtype"] is None
    assert out[2]["title"] == "théâtre" and out[2]["author"] == "é" and out[2]["nb_loans"] == 12
    assert out[2]["audience"] == "E" and not out[2]["repaired"]


def test_split_senses_and_edit_neighbours(spark, scratch_dir):
    schema = ("word string, gender string, base_form string, phonological_transcription string, "
              "frequency_index double, definitions string")
    rows = [("chat", "m", "chat", "Sa", 0.1, "a| |b"), ("chats", "m", "chat", None, None, None),
            ("char", "m", "char", None, float("nan"), ""), ("caht", None, None, None, None, "x"),
            ("chat", "m", "chat", "Sa", 0.1, "a| |b"), (None, None, None, None, None, "z")]
    write_table(spark, scratch_dir, "lexicon_entries", rows, schema)
    senses = lexicon.lexicon_split_senses(spark, scratch_dir).where(F.col("word") == "chat").collect()
    assert {(r["sense_count"], r["sense_no"], r["sense"]) for r in senses} == {(2, 1, "a"), (2, 2, "b")}
    n = {r["word"]: r["neighbours"] for r in lexicon.lexicon_edit_neighbours(spark, scratch_dir).collect()}
    assert n == {"chat": 2, "chats": 1, "char": 1, "caht": 0}


def test_null_profile_and_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, "x")], "a int, b string")
    prof = {r["column_name"]: (r["null_count"], r["null_fraction"]) for r in profile.null_profile(df).collect()}
    assert prof == {"a": (1, 1 / 3), "b": (2, 2 / 3), "*": (3, 1.0)}
    dup = {r["subset"]: (r["surplus"], r["rows_in_repeats"]) for r in
           profile.duplicate_counts(df, {"row": ["a", "b"], "a": ["a"]}).collect()}
    assert dup == {"row": (1, 2), "a": (1, 2)}


def test_dedup_keep_last_and_union(spark):
    a = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (None, "z", 3), (None, "w", 4)], "k int, v string, o int")
    kept = {r["k"]: r["v"] for r in clean.dedup_keep(a, ["k"], [F.col("o")], "last").collect()}
    assert kept == {1: "y", None: "w"}
    b = spark.createDataFrame([(5,)], "k int")
    u = clean.union_sources({"a": a, "b": b})
    assert u.count() == 5 and set(u.columns) == {"k", "v", "o", "source"}


def test_csv_scan_or_empty_and_round_trip(spark, scratch_dir):
    schema = "a string, b int"
    missing = files.csv_scan_or_empty(spark, os.path.join(scratch_dir, "nope.csv"), schema)
    assert missing.count() == 0 and missing.columns == ["a", "b"]
    # Made-up text with separators, quotes and a newline inside fields.
    rows = [("x, \"quoted\"\nline", 1), ("", 2), (None, 3)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "out.csv")
    files.write_csv(df, path)
    back = sorted((tuple(r) for r in files.read_csv_export(spark, path, df.schema).collect()), key=lambda r: r[1])
    assert back == rows


def test_chi_square_and_t_tails():
    assert stats.chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert stats.chi2_sf(7.814727903251178, 3) == pytest.approx(0.05, abs=1e-9)
    assert stats.student_t_two_sided(2.228138851986274, 10) == pytest.approx(0.05, abs=1e-9)
    assert math.isclose(stats.student_t_two_sided(0.0, 5), 1.0)


def test_group_summary_lists_empty_combinations(spark):
    from curatio.operators.stats import group_summary

    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 3.0), ("b", "x", 5.0), ("b", "x", None)], "g string, h string, v double")
    out = {(r["g"], r["h"]): (r["count"], r["mean"]) for r in group_summary(df, ["g", "h"], "v", include_empty=True).collect()}
    assert out == {("a", "x"): (1, 1.0), ("a", "y"): (1, 3.0), ("b", "x"): (1, 5.0), ("b", "y"): (0, None)}


def test_head_tail_and_sort(spark):
    from curatio.operators.ranking import head_tail, sort_rows

    df = spark.createDataFrame([(i, None if i == 3 else i % 2) for i in range(6)], "k int, p int")
    head, tail = head_tail(df, ["k"], 2)
    assert [r["k"] for r in head.collect()] == [0, 1] and [r["k"] for r in tail.collect()] == [5, 4]
    assert [r["k"] for r in sort_rows(df, ["p", "k"], [False, True]).collect()] == [1, 5, 0, 2, 4, 3]


def test_run_upsert_refresh_writes_a_version(spark, scratch_dir):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    out = os.path.join(scratch_dir, "v2")
    report = loans.run_upsert_refresh(spark, os.path.join(folder, "library_loans.parquet"),
                                      os.path.join(folder, "loan_fetches.parquet"),
                                      os.path.join(folder, "loan_availability.parquet"), out)
    assert report["written"]
    written = spark.read.parquet(os.path.join(out, "loans.parquet"))
    assert written.count() == loans.loans_upsert_refresh(spark, folder).count()
    csv = files.read_csv_export(spark, os.path.join(out, "loans.csv"), written.schema)
    assert csv.count() == written.count()
    assert spark.read.json(os.path.join(out, "metadata.json")).first()["row_count"] == written.count()


def test_feature_and_corpus_exports(spark, scratch_dir):
    from curatio.plans import dialogue
    from tests.conftest import data_root

    folder = os.path.join(data_root(), "odd")
    lexicon.export_features(spark, folder, scratch_dir)
    parquet = spark.read.parquet(os.path.join(scratch_dir, "lexicon_features.parquet"))
    assert parquet.count() == lexicon.lexicon_feature_export(spark, folder).count()
    back = dialogue.export_clean_corpus(spark, folder, os.path.join(scratch_dir, "corpus.csv"))
    original = dialogue.dialogue_clean_export(spark, folder)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_value_counts_and_group_sample(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), ("a", 5)], "k string, v int")
    vc = {r["k"]: (r["count"], r["share"]) for r in profile.value_counts(df, ["k"]).collect()}
    assert vc == {"a": (3, 0.6), "b": (1, 0.2), None: (1, 0.2)}
    top = [r["k"] for r in profile.value_counts(df, ["k"], dropna=True, top=1).collect()]
    assert top == ["a"]
    per = clean.sample_rows(df, 1, group_cols=["k"]).collect()
    assert sorted(r["k"] or "" for r in per) == ["", "a", "b"]
    again = clean.sample_rows(df.repartition(3), 1, group_cols=["k"]).collect()
    assert sorted(map(tuple, per), key=str) == sorted(map(tuple, again), key=str)


def test_batch_encoder_runs_once_per_task(spark, scratch_dir):
    from curatio.operators import semantic

    def load_model():
        # A made-up stand-in for a sentence model: vowel and consonant counts.
        def encode(texts):
            return [[sum(c in "aeiou" for c in t), sum(c.isalpha() and c not in "aeiou" for c in t)] for t in texts]

        return encode

    df = spark.createDataFrame([("x", "m", "chat noir"), ("y", "f", "arbre")], "word string, gender string, definitions string")
    out = {r["word"]: r["embedding"] for r in semantic.batch_encoder(load_model)(df, "definitions").collect()}
    assert out == {"x": [3.0, 5.0], "y": [2.0, 3.0]}
    labelled = lexicon.clusters_of(df, encoder=semantic.batch_encoder(load_model)).collect()
    assert {r["cluster"] for r in labelled} == {0, 1}


def test_global_positions_split_copies(spark):
    from curatio.operators.ranking import global_positions

    # A group of identical rows holding most of the table still gets distinct consecutive positions.
    rows = [(5, "x")] * 300 + [(i, f"r{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "v int, k string")
    out = global_positions(df, [F.col("v").desc(), F.col("k").asc()], slices=6, split_copies=True, sum_cols=["v"]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, len(rows) + 1))
    by_pos = sorted(out, key=lambda r: r["position"])
    running = 0
    for r in by_pos:
        running += r["v"]
        assert r["cum_v"] == running
    assert [r["v"] for r in by_pos] == sorted((v for v, _ in rows), reverse=True)


def test_exact_quantiles(spark):
    import numpy as np

    from curatio.operators.stats import exact_quantiles

    # Made-up values with a heavy tie and a long tail.
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.lognormal(7, 0.6, 30000), np.full(20000, 1200.0), rng.normal(0, 5, 2000)])
    df = spark.createDataFrame([(float(x),) for x in vals], "v double").repartition(7)
    qs = (0.0, 0.01, 0.25, 0.5, 0.7, 0.99, 1.0)
    assert exact_quantiles(df, "v", qs) == pytest.approx([float(x) for x in np.quantile(vals, qs)], rel=1e-12, abs=1e-9)
    halves = spark.range(120_000).selectExpr("double(id % 2) AS v")
    assert exact_quantiles(halves, "v", (0.25, 0.5, 0.75)) == [0.0, 0.5, 1.0]
    assert exact_quantiles(halves.limit(0), "v", (0.5,)) == [None]


def test_later_file_wins_in_upsert(spark, scratch_dir):
    from curatio.plans import loans

    row = "SELECT 2020 AS year, 5 AS nb_loans, 'T' AS title, 'A' AS author, '{}' AS publisher, '1' AS classification, 'CEN' AS library, 'S' AS spine_label, 'A' AS audience, CAST(NULL AS STRING) AS media_subtype, 'cds' AS media_type"
    many = " UNION ALL ".join([row.format(9)] * 400)
    path = f"{scratch_dir}/library_loans.parquet"
    spark.sql(row.format(1)).coalesce(1).write.parquet(path)
    # The larger second file is read first, yet its row is the last one stored.
    import glob
    import os

    first = glob.glob(f"{path}/part-*")[0]
    os.rename(first, f"{path}/part-00000.parquet")
    spark.sql(many).coalesce(1).write.parquet(f"{scratch_dir}/more")
    os.rename(glob.glob(f"{scratch_dir}/more/part-*")[0], f"{path}/part-00001.parquet")
    stored = spark.read.parquet(path)
    nothing = stored.withColumn("record_id", F.lit(1).cast("long")).limit(0)
    assert [r["publisher"] for r in loans.upsert_of(stored, nothing).collect()] == ["9"]


def test_generic_cleaning_operators(spark):
    df = spark.createDataFrame(
        [(" 2024-01-02 ", "1.5", " x ", 1), ("2024-01-03", "2", "-", 2), (None, "", "", 3)],
        "d string, n string, t string, k int")
    typed = clean.infer_types(df)
    assert dict(typed.dtypes)["d"] == "date" and dict(typed.dtypes)["n"] == "double" and dict(typed.dtypes)["t"] == "string"
    kept, dropped = clean.split_on_nulls(df, ["d"])
    assert kept.count() == 2 and dropped.count() == 1
    with pytest.raises(ValueError):
        clean.split_on_nulls(df, ["nope"])
    sent = [r["t"] for r in clean.normalize_sentinels(df, ["t"]).orderBy("k").collect()]
    assert sent == ["x", None, None]
    ordered = clean.order_columns(df, ["k", "missing", "t"], keep_rest=False, constants={"src": "api"})
    assert ordered.columns == ["k", "t"]
    tagged = clean.order_columns(df, ["k"], constants={"src": "api"})
    assert tagged.columns[0] == "k" and "src" in tagged.columns


def test_top_keys_and_intervals(spark):
    rows = spark.createDataFrame([("a", D(2020, 1, d)) for d in (1, 2, 3, 10)] + [("b", D(2020, 1, 2))],
                                 "g string, day date")
    top = clean.restrict_to_top_keys(rows, "g", 1)
    assert {r["g"] for r in top.collect()} == {"a"} and top.count() == 4
    spans = spark.createDataFrame([("a", D(2020, 1, 2), D(2020, 1, 3)), ("b", D(2020, 1, 5), D(2020, 1, 6))],
                                  "g string, start_date date, end_date date")
    inside = clean.rows_in_intervals(rows, spans, "day", group_col="g")
    assert sorted((r["g"], r["day"].day) for r in inside.collect()) == [("a", 2), ("a", 3)]
    anywhere = clean.rows_in_intervals(rows, spans, "day")
    assert sorted((r["g"], r["day"].day) for r in anywhere.collect()) == [("a", 2), ("a", 3), ("b", 2)]
