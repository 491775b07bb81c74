"""Benchmark questions inside documents, also with other numbers, names and units filled in.

Texts become templates: numbers, names and units turn into typed placeholders, case and punctuation
go. Windows of template words, and of the words themselves, are joined by hash, which gives for each
match where the question would start in the document. There the two are compared word by word, and
the values in the placeholders must correspond: where the question repeats a value, the document does too.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.llm.shared import written

# Words per window; one starts at every word, so any shared run of so many words is found.
WINDOW = 6
# Questions of fewer words must stand in a document as a whole: part of them is an ordinary phrase.
WHOLE_BELOW = 9
# Share of a longer question's words that a document must hold.
LEAST_SHARE = 0.5
# Windows of questions that are sent to every executor; more of them are shuffled.
BROADCAST_WINDOWS = 1_000_000

# Signs before a name, number or unit, and the one after it.
NAME, NUMBER, UNIT, END = "\u0001", "\u0002", "\u0003", "\u0004"
# A capitalised word inside a sentence.
NAMES = r"(?<=[\p{Ll}\p{Nd},;] )\p{Lu}\p{Ll}+"
NUMBERS = r"\p{Nd}+(?:[.,:/]\p{Nd}+)*"
# In lower case, after a number.
UNITS = (
    r"(?<=\p{Nd}" + END + r")\s?([kcmµn]?[mgls]|km/h|mph|h|min|in|ft|yd|mi|lb|oz|°[cf]|%|[$€£]|(?:kilo|centi|milli)?(?:met(?:er|re)|gram|lit(?:er|re))s?"
    r"|seconds?|minutes?|hours?|days?|weeks?|months?|years?|miles?|feet|foot|inch(?:es)?|pounds?|ounces?|dollars?|euros?|cents?|degrees?|percent)"
    r"(?![\p{L}\p{N}])"
)
# All but the sign of a unit.
PUNCTUATION = f"(?<!{UNIT})" + r"[^\p{L}\p{N}\s" + NAME + NUMBER + UNIT + END + "]+"


def marked(text: Column) -> Column:
    """Lower-cased words without punctuation, parted by one space, with names, numbers and units marked.

    :func:`words` and :func:`template` both split this, so that each place holds the same word in either.
    """
    named = F.lower(F.regexp_replace(text, NAMES, f"{NAME}$0{END}"))
    valued = F.regexp_replace(F.regexp_replace(named, NUMBERS, f"{NUMBER}$0{END}"), UNITS, f" {UNIT}$1{END}")
    return F.trim(F.regexp_replace(F.regexp_replace(valued, PUNCTUATION, ""), r"\s{2,}|[^\S ]", " "))


def words(marked_text: Column) -> Column:
    """The words themselves; one empty word for a text without any, null for null."""
    return F.split(F.regexp_replace(marked_text, f"[{NAME}{NUMBER}{UNIT}{END}]", ""), " ")


def template(marked_text: Column) -> Column:
    """The words with a placeholder for each name, number and unit."""
    return F.split(F.regexp_replace(marked_text, f"([{NAME}{NUMBER}{UNIT}])[^{END} ]*{END}", "$1"), " ")


def windows(hashed_words: Column, length: int = WINDOW) -> Column:
    """Hash of the ``length`` words from each word on, or of as many as are left."""
    return F.transform(hashed_words, lambda word, place: F.xxhash64(word, *[F.get(hashed_words, place + k) for k in range(1, length)]))


def hashed(some_words: Column) -> Column:
    return F.transform(some_words, lambda word: F.xxhash64(word))


def is_slot(template_word: Column) -> Column:
    return F.regexp_like(template_word, F.lit(f"[{NAME}{NUMBER}{UNIT}]"))


def from_place(doc_words: Column) -> Column:
    """``n`` words from place ``shift`` on; places before the first word are null."""
    shift, n = F.col("shift"), F.col("n")
    ahead = F.array_repeat(F.lit(None).cast("string"), -shift)
    return F.when(shift >= 0, F.slice(doc_words, shift + 1, n)).otherwise(F.concat(ahead, F.slice(doc_words, F.lit(1), n + shift)))


def find_questions(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE, key: str = "doc_id",
                   text: str = "text", item: str = "item_id") -> DataFrame:
    """Pairs of a document and a question that it holds.

    Returns ``key``, ``item``, share (of the question's words found in place, at least
    ``least_share``, also of those that are no values) and reworded (whether some value differs from
    the question's where most of it stands). Null and empty
    texts match nothing. Questions of fewer than nine words must be held as a whole, and with their
    own values if fewer than six of their words are no values. Repeated rows of either side count once.
    """
    asked_words = (
        benchmark.select(F.col(item).alias("item"), marked(F.col(text)).alias("marked"))
        .select("item", words(F.col("marked")).alias("item_words"), template(F.col("marked")).alias("item_template"))
        .where(F.col("item_words")[0] != "")
    )
    n = F.size("item_words")
    fixed = F.size(F.filter("item_template", lambda w: ~is_slot(w)))
    questions = written(
        asked_words.select("*", n.alias("n"), fixed.alias("n_fixed"), ((n >= WHOLE_BELOW) | (fixed >= WINDOW)).alias("any_values"))
        .dropDuplicates(["item", "item_words"]),
        "questions",
    )
    # Shorter questions than a window are looked up by windows of their own length.
    short = sorted(r["n"] for r in questions.where(F.col("n") < WINDOW).select("n").distinct().collect())
    # By the words too: in other case than the question's, names aren't seen as such.
    # A template of placeholders alone would fit any table of numbers.
    wordy = F.exists(F.slice("item_template", F.col("item_start") + 1, F.lit(WINDOW)), lambda w: ~is_slot(w))
    asked = (
        questions.where("any_values").select("item", "n", "item_template", F.posexplode(windows(hashed(F.col("item_template")))).alias("item_start", "hash"))
        .where(wordy).drop("item_template")
        .union(questions.select("item", "n", F.posexplode(windows(hashed(F.col("item_words"))))))
        .where(F.col("item_start") <= F.greatest(F.col("n") - WINDOW, F.lit(0)))
        .select("item", "item_start", "hash")
        .distinct()
    )
    if asked.count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    texts = docs.select(F.col(key).alias("doc"), marked(F.col(text)).alias("marked"))
    # All windows of a document in one array, those of each kind as long as its words. It is made where
    # it is exploded: of a column, Spark would first test the size, and hash all words anew per window.
    kinds = F.concat(windows(F.col("template_hashes")), windows(F.col("word_hashes")), *[windows(F.col("word_hashes"), length) for length in short])
    seen = (
        texts.select("doc", hashed(template(F.col("marked"))).alias("template_hashes"), hashed(words(F.col("marked"))).alias("word_hashes"))
        .select("doc", F.size("word_hashes").alias("n_words"), F.posexplode(kinds).alias("at", "hash"))
    )
    # Where the question would start in the document.
    places = written(
        seen.join(asked, "hash").select("doc", "item", (F.col("at") % F.col("n_words") - F.col("item_start")).alias("shift")).distinct(), "places"
    )
    # A question's words beside those in the document from where it would start.
    beside = F.arrays_zip(
        F.sequence(F.lit(0), F.col("n") - 1).alias("place"),
        F.col("item_template").alias("expected"),
        from_place(template(F.col("marked"))).alias("there"),
        F.col("item_words").alias("asked"),
        from_place(words(F.col("marked"))).alias("given"),
    )
    same = F.filter(beside, lambda w: (w["asked"] == w["given"]) | (F.col("any_values") & (w["expected"] == w["there"])))
    # Written, since each condition on what was found would else compare all words again.
    compared = written(
        texts.join(places, "doc").join(questions, "item").select("doc", "item", "shift", "n", "n_fixed", same.alias("found")), "compared"
    ).where((F.col("n") >= WHOLE_BELOW) | (F.size("found") == F.col("n")))
    slots = F.filter("found", lambda w: is_slot(w["expected"]))
    pairs = F.array_distinct(F.transform(slots, lambda w: F.struct(w["asked"], w["given"])))
    values = F.array_distinct(F.transform(slots, lambda w: w["asked"]))
    changed = F.exists(slots, lambda w: w["asked"] != w["given"])
    word = F.when(~is_slot(F.col("word.expected")), F.col("word.place"))
    held = (
        compared.where(F.size(pairs) == F.size(values))
        .select("doc", "item", "n", "n_fixed", changed.alias("changed"), F.size("found").alias("n_found"), F.explode("found").alias("word"))
        .groupBy("doc", "item")
        .agg(
            (F.count_distinct("word.place") / F.max("n")).alias("share"),
            F.try_divide(F.count_distinct(word), F.max("n_fixed")).alias("words_share"),
            # As at the place that holds most of the question.
            F.max_by("changed", F.struct("n_found", ~F.col("changed"))).alias("reworded"),
        )
    )
    # Values alone are no question, unless it has nothing else.
    as_asked = F.when(F.col("words_share").isNull(), ~F.col("reworded")).otherwise(F.col("words_share") >= least_share)
    return held.where((F.col("share") >= least_share) & as_asked).select(F.col("doc").alias(key), F.col("item").alias(item), "share", "reworded")


def without_questions(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark question. Those without a key can't be told apart and stay."""
    leaking = written(find_questions(docs, benchmark, key=key).select(key).distinct(), "leaking")
    return docs.join(leaking, key, "left_anti")
