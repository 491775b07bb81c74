"""Jobs without a SQL statement, checked against plain-Python versions of their rules over whole tables."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from curatio.plans import dialogue, gauge, lexicon

FOLDERS = ["sf0.01", "odd"]


def folder_of(name: str) -> str:
    from tests.conftest import data_root

    return os.path.join(data_root(), name)


def lexicon_rows(folder: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, "lexicon_entries.parquet"))


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@pytest.mark.parametrize("name", FOLDERS)
def test_edit_neighbours_equal_all_pairs(spark, name):
    folder = folder_of(name)
    words = sorted({w for w in lexicon_rows(folder)["word"] if isinstance(w, str) and w})
    by_len: dict[int, list[str]] = {}
    for w in words:
        by_len.setdefault(len(w), []).append(w)
    want = {}
    for w in words:
        n = 0
        for L in (len(w) - 1, len(w), len(w) + 1):
            n += sum(1 for o in by_len.get(L, []) if o != w and lev(w, o) == 1)
        want[w] = n
    got = {r["word"]: r["neighbours"] for r in lexicon.lexicon_edit_neighbours(spark, folder).collect()}
    assert got == want


def test_hypernyms_of_hand_worked_senses(spark, scratch_dir):
    rows = [("a", "Le mot désigne un animal qui vit la nuit|autre"), ("b", "sans rien"), ("c", None)]
    spark.createDataFrame(rows, "word string, definitions string").write.parquet(f"{scratch_dir}/lexicon_entries.parquet")
    got = {r["word"]: r["hypernym"] for r in lexicon.lexicon_hypernyms(spark, scratch_dir).collect()}
    assert got == {"a": "animal", "b": None, "c": None}


VOWELS = "aeiouyàâäéèêëïîôöùûüÿ"


def phono(w: str):
    pattern = "".join("V" if c.lower() in VOWELS else ("C" if c.isalpha() else c) for c in w)
    lw = w.lower()
    vs = VOWELS + "œæ"
    syl = max(1, sum(1 for c in lw if c in vs))
    idx = [i for i, c in enumerate(lw) if c in vs]
    if not idx:
        stress = None
    else:
        p, n = idx[-1], len(lw)
        stress = "final" if p >= n - 2 else ("penult" if p >= n - 4 else "anté-penult")
    return (w, pattern, syl, stress)


@pytest.mark.parametrize("name", FOLDERS)
def test_phonotactics_match_python(spark, name):
    folder = folder_of(name)
    want = Counter(phono(w) for w in lexicon_rows(folder)["word"] if isinstance(w, str))
    got = Counter(tuple(r) for r in lexicon.lexicon_phonotactics(spark, folder).collect())
    assert got == want


def test_compound_parts_of_hand_worked_words(spark, scratch_dir):
    words = {"porte-monnaie": ["porte", "monnaie"], "grandPlace": ["grand", "Place"]}
    spark.createDataFrame([(w,) for w in words], "word string").write.parquet(f"{scratch_dir}/lexicon_entries.parquet")
    got = {r["word"]: r["parts"] for r in lexicon.lexicon_compound_split(spark, scratch_dir).collect()}
    assert got == words


@pytest.mark.parametrize("name", FOLDERS)
def test_irregular_forms_match_python(spark, name):
    folder = folder_of(name)
    want = Counter()
    for w, b in lexicon_rows(folder)[["word", "base_form"]].itertuples(index=False):
        if not isinstance(w, str):
            continue
        d = lev(w, b) if isinstance(b, str) and b else None
        extended = isinstance(b, str) and b != "" and w.startswith(b) and 1 <= len(w) - len(b) <= 4
        want[(w, b if isinstance(b, str) else None, d, bool(d is not None and d > 2 and not extended))] += 1
    got = Counter(tuple(r) for r in lexicon.lexicon_irregular_forms(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_spelling_complexity_matches_python(spark, name):
    folder = folder_of(name)
    rows = lexicon_rows(folder)
    chars = Counter(c for d in rows["definitions"] if isinstance(d, str) for c in d)
    top = sorted(chars.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    common = {c.lower() for c, _ in top}
    want = Counter()
    for w in rows["word"]:
        if not isinstance(w, str):
            continue
        lw = w.lower()
        letters = [c for c in lw if c.isalpha()]
        unc = sum(1 for c in letters if c not in common)
        cons = sum(1 for c in letters if c not in VOWELS)
        clusters = len(re.findall(r"[bcdfghjklmnpqrstvwxyz]{2,}", lw))
        score = 0.0 if not lw else unc / max(1, len(lw)) + clusters / max(1, cons)
        want[(w, unc, clusters, round(score, 9))] += 1
    got = Counter((r[0], r[1], r[2], round(r[3], 9)) for r in lexicon.lexicon_spelling_complexity(spark, folder).collect())
    assert got == want


def test_top_content_tokens_match_python(spark):
    folder = folder_of("sf0.01")
    stops = {w.lower() for w in dialogue.english_stop_words()}
    toks = Counter()
    for r in dialogue.dialogue_clean_text(spark, folder).select("clean_text").collect():
        if r[0]:
            toks.update(t for t in r[0].split(" ") if t.lower() not in stops)
    want = [(i + 1, t, n) for i, (t, n) in enumerate(sorted(toks.items(), key=lambda kv: (-kv[1], kv[0]))[:20])]
    got = [tuple(r) for r in dialogue.dialogue_top_content_tokens(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_clean_text_nfc_and_asides(spark):
    # Made-up dialogue lines for the test, including a decomposed accent and nested brackets.
    rows = [("1", "{Softly}Go  \"home\" [NOW]"), ("2", "Café <a [b] c>"), ("3", None), ("4", "\ttab\x07bell�")]
    df = spark.createDataFrame(rows, "formID string, text_content string")
    out = {r["formID"]: (r["clean_text"], r["paratext"]) for r in dialogue.cleaned_of(df).collect()}
    assert out["1"] == ("go home", "{Softly} [NOW]")
    assert out["2"] == (unicodedata.normalize("NFC", "café <a c>").lower(), "[b]")
    assert out["3"] == ("", "")
    assert out["4"] == ("tabbell", "")


def test_distinct_profile_matches_python(spark):
    import pyarrow.parquet as pq

    folder = folder_of("odd")
    table = pq.read_table(os.path.join(folder, "gauge_readings.parquet"))
    got = {r["column_name"]: (r["distinct_with_null"], r["distinct_non_null"], r["value_list"]) for r in
           gauge.gauge_distinct_profile(spark, folder).collect()}
    assert list(got) == table.column_names
    for c in table.column_names:
        values = table.column(c).to_pylist()
        keys = {("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in values if v is not None}
        has_null = any(v is None for v in values)
        assert got[c][1] == len(keys), c
        assert got[c][0] == len(keys) + int(has_null), c
        if got[c][0] < 10:
            assert got[c][2] is not None and len(got[c][2]) == len(keys), c
        else:
            assert got[c][2] is None, c


def test_quantiles_approx_within_rank_error(spark):
    folder = folder_of("sf0.01")
    pdf = pd.read_parquet(os.path.join(folder, "gauge_readings.parquet"))
    pdf = pdf[pdf.water_level_mm.notna() & ~np.isnan(pdf.water_level_mm)]
    for r in gauge.gauge_level_quantiles_approx(spark, folder).collect():
        v = np.sort(pdf[pdf.station_code == r["station_code"]].water_level_mm.to_numpy())
        n = len(v)
        assert r["n"] == n
        lo = math.floor(r["probability"] * n - 0.01 * n)
        hi = math.ceil(r["probability"] * n + 0.01 * n)
        ranks = np.nonzero(v == r["value"])[0] + 1
        assert any(lo <= k <= hi for k in ranks)


def test_normal_qq_points(spark):
    from statistics import NormalDist

    folder = folder_of("sf0.01")
    pdf = pd.read_parquet(os.path.join(folder, "gauge_readings.parquet"))
    v = pdf.water_level_mm.dropna()
    v = v[~np.isnan(v)]
    rows = gauge.gauge_level_normal_qq(spark, folder).orderBy("i").collect()
    assert len(rows) == 99
    xs = [NormalDist().inv_cdf((i - 0.5) / 99) for i in range(1, 100)]
    ys = [float(np.quantile(v, (i - 0.5) / 99)) for i in range(1, 100)]
    slope, intercept = np.polyfit(xs, ys, 1)
    for r, x, y in zip(rows, xs, ys):
        assert r["theoretical"] == pytest.approx(x, rel=1e-9)
        assert r["sample"] == pytest.approx(y, rel=1e-9)
        assert r["slope"] == pytest.approx(slope, rel=1e-7)
        assert r["intercept"] == pytest.approx(intercept, rel=1e-7, abs=1e-6)


def test_ols_matches_numpy(spark):
    folder = folder_of("sf0.01")
    rows = lexicon_rows(folder)
    x, y = [], []
    for f, d in rows[["frequency_index", "definitions"]].itertuples(index=False):
        if f is None or not np.isfinite(f):
            continue
        senses = len([p.strip() for p in (d if isinstance(d, str) else "").split("|") if p.strip()])
        x.append(f)
        y.append(math.log1p(senses))
    x, y = np.array(x), np.array(y)
    slope, intercept = np.polyfit(x, y, 1)
    r = np.corrcoef(x, y)[0, 1]
    got = lexicon.lexicon_senses_frequency_ols(spark, folder).first()
    assert got["n"] == len(x)
    assert got["slope"] == pytest.approx(slope, rel=1e-7)
    assert got["intercept"] == pytest.approx(intercept, rel=1e-7)
    assert got["pearson_r"] == pytest.approx(r, rel=1e-6)
    assert 0.0 <= got["p_value"] <= 1.0


def test_sample_rows_is_repeatable_sub_multiset(spark):
    folder = folder_of("odd")
    full = Counter(tuple(r) for r in lexicon.entries(spark, folder).collect())
    a = lexicon.lexicon_sample_rows(spark, folder, n=50)
    b = lexicon.lexicon_sample_rows(spark, folder, n=50).repartition(7)
    ra = Counter(tuple(r) for r in a.collect())
    rb = Counter(tuple(r) for r in b.collect())
    assert sum(ra.values()) == 50
    assert ra == rb
    assert all(full[k] >= v for k, v in ra.items())


def test_semantic_cluster_laws(spark):
    folder = folder_of("sf0.01")
    df = lexicon.entries(spark, folder)
    labelled = lexicon.clusters_of(df).collect()
    n = sum(1 for r in labelled if r["definitions"] is not None and r["definitions"].strip())
    k = min(20, max(2, n // 200))
    by_def = {}
    for r in labelled:
        if r["cluster"] is None:
            assert r["definitions"] is None or not r["definitions"].strip()
            continue
        by_def.setdefault(r["definitions"], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in by_def.values())
    used = {c for v in by_def.values() for c in v}
    assert used == set(range(len(used))) and len(used) <= k
    again = {r["definitions"]: r["cluster"] for r in lexicon.clusters_of(df).collect() if r["cluster"] is not None}
    assert all(again[d] in v for d, v in by_def.items())


def test_robust_fit_finds_a_planted_line(spark, scratch_dir):
    import random

    # Made-up lexicon rows for the test: sense counts follow a planted line in frequency, plus outliers.
    rnd = random.Random(1)
    rows = []
    for i in range(400):
        x = rnd.uniform(0.002, 0.4)
        senses = round(math.expm1(0.5 + 5.0 * x))
        rows.append((f"w{i}", "m", None, None, x, "|".join(["s"] * max(senses, 0)) if senses > 0 else None))
    for i in range(60):
        rows.append((f"o{i}", "f", None, None, rnd.uniform(0.002, 0.4), "|".join(["s"] * rnd.randint(30, 80))))
    schema = ("word string, gender string, base_form string, phonological_transcription string, "
              "frequency_index double, definitions string")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, "lexicon_entries.parquet"))
    fit = lexicon.lexicon_senses_frequency_robust_fit(spark, scratch_dir).first()
    assert fit["n"] == 460 and fit["inliers"] >= 350
    assert fit["slope"] == pytest.approx(5.0, abs=0.6)
    again = lexicon.lexicon_senses_frequency_robust_fit(spark, scratch_dir).first()
    assert again == fit


def test_frequency_density_matches_numpy(spark):
    folder = folder_of("sf0.01")
    x = lexicon_rows(folder)["frequency_index"].to_numpy(dtype=float)
    x = x[np.isfinite(x)]
    n, s = len(x), x.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    want = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = sorted(lexicon.lexicon_frequency_density(spark, folder).collect(), key=lambda r: r["grid_index"])
    assert [r["grid_index"] for r in got] == list(range(200))
    assert np.allclose([r["x"] for r in got], grid, rtol=1e-9, atol=1e-12)
    assert np.allclose([r["density"] for r in got], want, rtol=1e-7)


def test_chi_square_matches_python(spark):
    from curatio.operators.stats import chi2_sf

    folder = folder_of("sf0.01")
    rows = lexicon_rows(folder)
    rows = rows[rows["gender"].isin(["m", "f"]) & rows["word"].notna()]
    lengths = rows["word"].str.len().to_numpy()
    edges = sorted(set(np.quantile(lengths, [0, 0.25, 0.5, 0.75, 1.0])))
    inner = edges[:-1]
    bins = [sum(1 for e in inner if e <= v) for v in lengths]
    table = pd.crosstab(pd.Series(bins, name="b"), rows["gender"].to_numpy())
    obs = table.to_numpy(dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    dof = (obs.shape[0] - 1) * (obs.shape[1] - 1)
    c = 0.5 if dof == 1 else 0.0
    stat = float((np.maximum(np.abs(obs - exp) - c, 0) ** 2 / exp).sum())
    got = lexicon.lexicon_gender_length_chi_square(spark, folder).first()
    assert got["n"] == len(lengths) and got["dof"] == dof
    assert got["statistic"] == pytest.approx(stat, rel=1e-9)
    assert got["p_value"] == pytest.approx(chi2_sf(stat, dof), rel=1e-9)


def test_map_and_composition_cover_every_vector(spark):
    folder = folder_of("sf0.01")
    rows = lexicon_rows(folder)
    with_text = int(rows["definitions"].map(lambda d: isinstance(d, str) and d.strip() != "").sum())
    coords = lexicon.lexicon_definition_map_2d(spark, folder).collect()
    assert len(coords) == with_text and all(r["x"] is not None and r["y"] is not None for r in coords)
    comp = lexicon.lexicon_cluster_composition(spark, folder).collect()
    assert sum(r["total"] for r in comp) == with_text
    assert all(r["m"] + r["f"] + r["unknown"] == r["total"] for r in comp)


def test_definition_embeddings_are_unit_vectors_keyed_by_text(spark):
    folder = folder_of("odd")
    rows = lexicon.lexicon_definition_embeddings(spark, folder).collect()
    defs = lexicon_rows(folder)["definitions"]
    assert len(rows) == int(defs.map(lambda d: isinstance(d, str) and d.strip() != "").sum())
    seen = {}
    for r in rows:
        v = np.array(r["embedding"], dtype=float)
        assert len(v) == 256
        norm = float(np.linalg.norm(v))
        assert norm == pytest.approx(1.0, rel=1e-6) or norm == 0.0
        if r["definitions"] in seen:
            assert seen[r["definitions"]] == r["embedding"]
        seen[r["definitions"]] = r["embedding"]


def test_page_report_matches_python(spark):
    import json

    folder = folder_of("sf0.1")
    pages = pd.read_parquet(os.path.join(folder, "gauge_pages.parquet"))
    want = Counter()
    recs = Counter()
    for status, body in pages[["http_status", "body"]].itertuples(index=False):
        if status != 200:
            outcome = "error_status"
        else:
            try:
                data = json.loads(body).get("data")
                outcome = "ok" if isinstance(data, list) else "malformed"
            except (ValueError, AttributeError):
                outcome = "malformed"
        want[outcome] += 1
        recs[outcome] += len(data) if outcome == "ok" else 0
    got = {r["outcome"]: (r["pages"], r["records"]) for r in gauge.gauge_page_report(spark, folder).collect()}
    assert got == {k: (want[k], recs[k]) for k in want}


def test_pos_collocations_match_python(spark):
    import regex

    folder = folder_of("sf0.01")
    rows = lexicon_rows(folder)
    nouns = {w.lower() for w, g in rows[["word", "gender"]].itertuples(index=False)
             if isinstance(w, str) and isinstance(g, str) and g.strip().lower() in ("m", "f", "m.", "f.")}
    stops = set(lexicon.FRENCH_STOP_WORDS)
    adj = regex.compile("(" + "|".join(lexicon.ADJECTIVE_SUFFIXES) + ")$")

    def tag(t):
        if not regex.fullmatch(r"\p{L}+", t):
            return "PUNCT"
        if t in stops:
            return "STOP"
        if t in nouns:
            return "NOUN"
        return "ADJ" if adj.search(t) else "NOUN"

    counts = Counter()
    for d in rows["definitions"]:
        toks = regex.findall(r"\p{L}+|[^\p{L}\s]", (d if isinstance(d, str) else "").lower())
        for a, b in zip(toks, toks[1:]):
            pattern = {("ADJ", "NOUN"): "ADJ NOUN", ("NOUN", "ADJ"): "NOUN ADJ", ("NOUN", "NOUN"): "NOUN NOUN"}.get(
                (tag(a), tag(b)))
            if pattern:
                counts[(f"{a} {b}", pattern)] += 1
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0]))[:50]
    want = [(i + 1, k[0], k[1], n) for i, (k, n) in enumerate(want)]
    got = [tuple(r) for r in lexicon.lexicon_pos_collocations(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_feature_export_agrees_with_each_feature_job(spark):
    folder = folder_of("odd")
    export = lexicon.lexicon_feature_export(spark, folder).collect()
    assert len(export) == int(lexicon_rows(folder)["word"].notna().sum())
    checks = {
        "hypernym": (lexicon.lexicon_hypernyms, "hypernym"),
        "irregular": (lexicon.lexicon_irregular_forms, "irregular"),
        "pattern": (lexicon.lexicon_phonotactics, "pattern"),
        "stress": (lexicon.lexicon_phonotactics, "stress"),
        "complexity": (lexicon.lexicon_spelling_complexity, "complexity"),
        "score": (lexicon.lexicon_provenance_score, "score"),
    }
    for col, (job, name) in checks.items():
        want = Counter((r["word"], r[name]) for r in job(spark, folder).collect() if r["word"] is not None)
        got = Counter((r["word"], r[col]) for r in export)
        assert got == want, col
    parts = Counter((r["word"], tuple(r["parts"])) for r in lexicon.lexicon_compound_split(spark, folder).collect()
                    if r["word"] is not None)
    assert Counter((r["word"], tuple(r["parts"])) for r in export) == parts
