"""What the lexicon teaches about words: how they change into their lemma, their company, and their part of speech."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.functions import words as W
from curatio.functions.values import trim_unicode
from curatio.operators.ranking import global_positions, top_k
from curatio.operators.tagging import ENDING_LETTERS, learn_tagger, tag_tokens
from curatio.plans.lexicon import ADJECTIVE_SUFFIXES, FRENCH_STOP_WORDS, entries, lexicon_split_senses
from curatio.session import stored

# ---------------------------------------------------------------- lemmas


def lemma_pairs(df: DataFrame) -> DataFrame:
    """Distinct words with their lemma, and what the lemma cuts off the word and adds to the rest."""
    pairs = df.select(*[F.lower(trim_unicode(c)).alias(n) for c, n in (("word", "word"), ("base_form", "lemma"))])
    pairs = pairs.where("word != '' AND lemma != ''").distinct()
    shorter = F.least(F.length("word"), F.length("lemma"))
    same = F.size(F.filter(F.sequence(F.lit(1), shorter), lambda k: F.left("word", k) == F.left("lemma", k)))
    return pairs.select("word", "lemma", F.right("word", F.length("word") - same).alias("cut"), F.right("lemma", F.length("lemma") - same).alias("addition"))


def endings(df: DataFrame, word: str) -> DataFrame:
    """``df`` once per ending of ``word``, from its last letter to the whole."""
    return df.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length(word)), lambda k: F.right(word, k))).alias("ending"))


def guess_lemmas(targets: DataFrame, pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """The lemma of each target (column word), by the rule that most pairs of like ending follow.

    Only the longest ending that at least ``min_pairs`` pairs share counts, and of their rules those
    whose cut part ends the target. Without one, the target is its own lemma, with a null ending.
    """
    rules = endings(pairs, "word").groupBy("ending", "cut", "addition").agg(F.count(F.lit(1)).alias("support"))
    shared = rules.groupBy("ending").agg(F.sum("support").alias("n")).where(F.col("n") >= min_pairs).select("ending")
    longest = endings(targets, "word").join(shared, "ending", "left_semi").groupBy("word").agg(
        F.max_by("ending", F.length("ending")).alias("ending")
    )
    order = F.struct((-F.col("support")).alias("_minus"), F.length("cut").alias("_length"), "cut", "addition")
    best = longest.join(rules, "ending").where(F.endswith("word", "cut")).groupBy("word", "ending").agg(F.min(order).alias("rule"))
    lemma = F.concat(F.left("word", F.length("word") - F.length("rule.cut")), "rule.addition")
    return targets.join(best, "word", "left").select(
        "word", F.coalesce(lemma, "word").alias("lemma"), "ending", F.coalesce(-F.col("rule._minus"), F.lit(0)).cast("long").alias("support")
    )


def lexicon_lemma_guesses(spark: SparkSession, folder: str, min_pairs: int = 3) -> DataFrame:
    """Guesses the lemma of all words and definition tokens for which the lexicon has none."""
    df = entries(spark, folder)
    pairs = stored(lemma_pairs(df), "lemma-pairs")
    tokens = df.select(F.explode(W.letter_tokens("definitions")).alias("word")).where(F.length("word") >= 2)
    targets = df.select(F.lower(trim_unicode("word")).alias("word")).where("word != ''").union(tokens).distinct()
    return guess_lemmas(targets.join(pairs.select("word"), "word", "left_anti"), pairs, min_pairs)


def lexicon_lemma_accuracy(spark: SparkSession, folder: str, min_pairs: int = 3) -> DataFrame:
    """How many held-out words, one in five, get their lemma right, beside the share right if words stay as they are."""
    pairs = stored(lemma_pairs(entries(spark, folder)).withColumn("held_out", F.pmod(F.xxhash64("word"), F.lit(5)) == 0), "lemma-pairs")
    known = pairs.where("held_out").groupBy("word").agg(F.collect_set("lemma").alias("lemmas"))
    guesses = guess_lemmas(known.select("word"), pairs.where("NOT held_out"), min_pairs)
    right = [F.avg(F.array_contains("lemmas", F.col(c)).cast("double")).alias(name) for c, name in (("lemma", "guessed_right"), ("word", "unchanged_right"))]
    return known.join(guesses, "word").agg(F.count(F.lit(1)).alias("words"), *right)


# ---------------------------------------------------------------- word vectors


def word_vectors(texts: DataFrame, tokens: str, size: int = 100, min_uses: int = 5, window: int = 5) -> DataFrame:
    """``token``, ``uses`` and a unit ``vector`` for each word of ``tokens`` (an array per row) with enough uses.

    Counts which words stand within ``window`` places of each other, weighs each pair by how much more
    often it occurs than chance would have it, and factorises the weights. Words with the same company
    get like vectors, even if they never meet. Each word is also its own company, so none is left out.
    """
    from pyspark.ml.recommendation import ALS

    uses = texts.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    words = global_positions(uses.where(F.col("uses") >= min_uses), [F.col("token")])
    words = stored(words.select("token", "uses", (F.col("position") - 1).cast("int").alias("id")), "words")
    n = F.size(tokens)
    # Each word with those after it; the other direction follows from symmetry.
    shifted = [
        F.when(n > k, F.arrays_zip(F.slice(tokens, F.lit(1), F.greatest(n - k, F.lit(1))).alias("a"), F.slice(tokens, k + 1, F.greatest(n - k, F.lit(1))).alias("b")))
        for k in range(1, window + 1)
    ]
    pairs = texts.select(F.explode(F.flatten(F.array_compact(F.array(*shifted)))).alias("p")).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    for side in "ab":
        known = words.select(F.col("token").alias(side), F.col("id").alias(f"id_{side}"))
        pairs = pairs.join(known, side)
    both = pairs.select("id_a", "id_b", "n").union(pairs.select("id_b", "id_a", "n")).union(words.select("id", "id", "uses"))
    both = stored(both.groupBy("id_a", "id_b").agg(F.sum("n").alias("n")), "company")
    totals = both.groupBy("id_a").agg(F.sum("n").alias("n_a"))
    chance = F.col("n_a") * F.col("n_b") / F.lit(both.agg(F.sum("n")).first()[0] or 1)
    weights = (
        both.join(totals, "id_a").join(totals.select(F.col("id_a").alias("id_b"), F.col("n_a").alias("n_b")), "id_b")
        .select("id_a", "id_b", F.log(F.col("n") / chance).cast("float").alias("weight")).where("weight > 0 OR id_a = id_b")
        .withColumn("weight", F.greatest("weight", F.lit(0.1).cast("float")))
    )
    if words.isEmpty():
        return words.select("token", "uses", F.array().cast("array<double>").alias("vector"))
    model = ALS(rank=size, maxIter=10, regParam=0.05, implicitPrefs=True, userCol="id_a", itemCol="id_b", ratingCol="weight", seed=1).fit(stored(weights, "weights"))
    factors = model.userFactors.select("id", F.col("features").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    return words.join(factors, "id").withColumn("norm", norm).select("token", "uses", F.transform("v", lambda x: x / F.col("norm")).alias("vector"))


def lexicon_word_vectors(spark: SparkSession, folder: str, min_uses: int = 5, size: int = 100) -> DataFrame:
    """A vector for every word used in definitions, learned from the words around it."""
    senses = lexicon_split_senses(spark, folder).select(W.letter_tokens("sense").alias("tokens"))
    return word_vectors(stored(senses, "senses"), "tokens", size, min_uses)


# ---------------------------------------------------------------- parts of speech

TAGS = ["NOUN", "ADJ", "VERB", "FUNCTION", "MARK"]
VERB_SUFFIXES = ["er", "ir", "re", "ait", "ent"]


def first_guess(kind: str) -> list[float]:
    """Probabilities of :data:`TAGS` for a stop word or for the ending of other words, before any training."""
    if not kind.startswith("-") or kind == "--":
        return [0.02, 0.02, 0.02, 0.93, 0.01]
    if kind != "-" and not kind[-1].isalpha():
        return [0.001, 0.001, 0.001, 0.001, 0.996]
    if kind.endswith(tuple(suffix[-ENDING_LETTERS:] for suffix in ADJECTIVE_SUFFIXES)):
        return [0.3, 0.6, 0.08, 0.01, 0.01]
    if kind.endswith(tuple(VERB_SUFFIXES)):
        return [0.35, 0.1, 0.53, 0.01, 0.01]
    return [0.7, 0.2, 0.08, 0.01, 0.01]


def tagged_definitions(df: DataFrame) -> DataFrame:
    """``tokens`` (words and marks) of every definition with their ``tags``, learned from these definitions."""
    marks_too = F.regexp_extract_all(F.lower("definitions"), F.lit(r"\p{L}+|[^\p{L}\s]"), F.lit(0)).alias("tokens")
    texts = stored(df.where("definitions IS NOT NULL").select(marks_too), "definitions")
    return tag_tokens(texts, "tokens", learn_tagger(texts, "tokens", TAGS, FRENCH_STOP_WORDS, first_guess))


def lexicon_tagged_collocations(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Top adjective-noun (either order) and noun-noun pairs of neighbouring words in definitions.

    Tags depend on the words around, so one pair can occur with several patterns; marks break pairs.
    """
    tagged = tagged_definitions(entries(spark, folder)).where(F.size("tokens") > 1)
    words = F.arrays_zip("tokens", "tags")
    pairs = F.arrays_zip(F.slice(words, F.lit(1), F.size(words) - 1).alias("a"), F.slice(words, F.lit(2), F.size(words) - 1).alias("b"))
    found = tagged.select(F.explode(pairs).alias("p")).select(
        F.concat_ws(" ", "p.a.tokens", "p.b.tokens").alias("bigram"), F.concat_ws(" ", "p.a.tags", "p.b.tags").alias("pattern")
    )
    counts = found.where(F.col("pattern").isin("ADJ NOUN", "NOUN ADJ", "NOUN NOUN")).groupBy("bigram", "pattern").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.col("count").desc(), F.col("bigram"), F.col("pattern")], k).select(F.col("rank").cast("int"), "bigram", "pattern", "count")
