"""Lemma rules, word vectors and part-of-speech tags. The small texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from curatio.operators.tagging import learn_tagger, tag_tokens
from curatio.plans import word_models as M
from tests.conftest import data_root


def rule(word: str, lemma: str) -> tuple[str, str]:
    same = len(os.path.commonprefix([word, lemma]))
    return word[same:], lemma[same:]


def plain_guess(target: str, pairs: set[tuple[str, str]], least: int = 3) -> tuple:
    for k in range(len(target), 0, -1):
        like = [p for p in pairs if p[0].endswith(target[-k:])]
        if len(like) >= least:
            rules = Counter(r for r in (rule(*p) for p in like) if target.endswith(r[0]))
            if rules:
                cut, add = min(rules, key=lambda r: (-rules[r], len(r[0]), *r))
                return target[: len(target) - len(cut)] + add, target[-k:], rules[cut, add]
            break
    return target, None, 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lemma_guesses_match_plain_python(spark, name):
    folder = os.path.join(data_root(), name)
    rows = M.entries(spark, folder).select("word", "base_form").collect()
    pairs = {(w.strip().lower(), b.strip().lower()) for w, b in rows if w and b and w.strip() and b.strip()}
    found = M.lexicon_lemma_guesses(spark, folder).collect()
    assert len({r.word for r in found}) == len(found) > 50 and not {r.word for r in found} & {w for w, _ in pairs}
    for r in found[::7]:
        assert (r.lemma, r.ending, r.support) == plain_guess(r.word, pairs), r.word


def test_lemma_rules(spark):
    pairs = spark.createDataFrame([(f"{s}aux", f"{s}al") for s in ("chev", "can", "journ")] + [(f"{s}s", s) for s in ("chat", "rat", "pot", "mot")], "word string, base_form string")
    targets = spark.createDataFrame([("signaux",), ("buts",), ("xyz",)], "word string")
    found = {r.word: (r.lemma, r.ending, r.support) for r in M.guess_lemmas(targets, M.lemma_pairs(pairs)).collect()}
    assert found == {"signaux": ("signal", "aux", 3), "buts": ("but", "ts", 4), "xyz": ("xyz", None, 0)}
    accuracy = M.lexicon_lemma_accuracy(spark, os.path.join(data_root(), "sf0.01")).first()
    assert accuracy.words > 100 and 0.5 < accuracy.guessed_right <= 1


def test_words_in_like_company_have_like_vectors(spark):
    rng = random.Random(5)
    groups = [[f"{c}{k}" for k in range(15)] for c in "ab"]
    texts = [rng.sample(groups[n % 2], 5) for n in range(400)] + [["alone"]] * 6 + [["rare", None]] + [[]]
    rows = M.word_vectors(spark.createDataFrame([(t,) for t in texts], "tokens array<string>"), "tokens", size=20).collect()
    vectors = {r.token: np.array(r.vector) for r in rows}
    assert vectors.keys() == {*groups[0], *groups[1], "alone"}
    assert all(len(v) == 20 and abs(v @ v - 1) < 1e-6 for v in vectors.values())
    together = defaultdict(list)
    for a, b in combinations(groups[0] + groups[1], 2):
        together[a[0] == b[0]].append(vectors[a] @ vectors[b])
    assert np.mean(together[True]) > np.mean(together[False]) + 0.3


def test_tags_depend_on_the_context(spark):
    rng, nouns, adjectives = random.Random(2), ["maison", "main", "porte", "route"], ["joyeuse", "magique", "aimable"]
    texts = [["une", rng.choice(nouns)] + [rng.choice(adjectives)] * (n % 2) + ["."] for n in range(300)]
    texts += [["une", "ferme", "."], ["une", "main", "ferme", "."]] * 20 + [None, []]
    df = spark.createDataFrame([(t,) for t in texts], "tokens array<string>").repartition(3)
    tagged = tag_tokens(df, "tokens", learn_tagger(df, "tokens", M.TAGS, ["une"], M.first_guess)).collect()
    tags = {" ".join(r.tokens): r.tags for r in tagged if r.tokens}
    assert tags["une ferme ."] == ["FUNCTION", "NOUN", "MARK"]
    assert tags["une main ferme ."] == ["FUNCTION", "NOUN", "ADJ", "MARK"]
    assert sorted(len(r.tags) for r in tagged if not r.tokens) == [0, 0]


def test_collocations(spark):
    rows = M.lexicon_tagged_collocations(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert len(rows) == 50 and [r["count"] for r in rows] == sorted((r["count"] for r in rows), reverse=True)
    assert {r.pattern for r in rows} <= {"ADJ NOUN", "NOUN ADJ", "NOUN NOUN"} and all(len(r.bigram.split()) == 2 for r in rows)
