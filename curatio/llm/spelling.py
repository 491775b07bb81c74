"""Spellings one letter apart, found with bitsets over the vocabulary, and the usual form of each word.

For every position and letter, a bitset tells which words have that letter there. A word is looked up
by reading its letters once: one set of all words holds those without an error so far, three more
those with one: a replaced letter, or one too many or too few, which are compared with the position
after or before from then on. Each step is a few operations on whole bitsets.

The vocabulary is cut into slices so that near words meet: of two words one letter apart, all but one
of a few pieces of the shorter one stand in both. So each word goes once to the slice of each such
rest. Slices stay small however large the vocabulary gets, and no pair of words is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.llm.shared import written

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_USES = 2
# A near word is the usual form if it is used so many times as often.
FORM_RATIO = 10
PIECES = 3
# Words compared at once, and letters they may have together.
SLICE_WORDS, SLICE_LETTERS = 1024, 1 << 20

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_uses(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, letters: str = LETTERS) -> DataFrame:
    """One row per use of a word: ``docs`` without ``text``, with ``word``, A to Z in lower case.

    Words are whole runs of ``letters``, at least ``least_length`` long. Null texts have none.
    """
    runs = F.regexp_extract_all(text, F.lit(f"[{letters}]{{{least_length},}}"), F.lit(0))
    kept = [c for c in docs.columns if c not in (text, "word")]
    return docs.select(*kept, F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, UPPER.lower()))


def letter_table(words: list[str]) -> np.ndarray:
    """Words as rows of letter numbers from 1, followed by at least two zeros."""
    lengths = np.array([len(w) for w in words])
    table = np.zeros((len(words), lengths.max() + 2), "int64")
    table[np.arange(table.shape[1]) < lengths[:, None]] = np.unique(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"), return_inverse=True)[1] + 1
    return table


def one_letter_apart(table: np.ndarray, queries: slice, known: slice) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``queries`` and of ``known`` that differ by one letter inserted, deleted or replaced."""
    asked, words = table[queries], table[known]
    numbers, room = np.arange(table.max() + 1)[:, None], -len(words) % 64

    def holders(position: int) -> np.ndarray:
        """Per letter, the bitset of words that have it at ``position``; the end of a word counts as a letter."""
        return np.packbits(np.pad(words[:, position] == numbers, ((0, 0), (0, room))), axis=1).view("u8")

    same = np.full((len(asked), (len(words) + room) // 64), ~np.uint64(0))
    replaced, longer, shorter = np.zeros((3, *same.shape), "u8")
    before, here = np.zeros((len(numbers), same.shape[1]), "u8"), holders(0)
    for position in range(table.shape[1] - 1):
        after, letter = holders(position + 1), asked[:, position]
        match = here[letter]
        replaced = replaced & match | same & ~match
        longer = (longer | same) & after[letter]
        shorter = shorter & before[letter] | same
        same &= match
        before, here = here, after
    found = (replaced | longer | shorter) & ~same
    row, block = np.nonzero(found)
    hit, bit = np.nonzero(np.unpackbits(found[row, block].view("u1").reshape(-1, 8), axis=1))
    column = block[hit] * 64 + bit
    real = column < len(words)
    return row[hit][real] + queries.start, column[real] + known.start


def slices(keys: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts sorted rows between groups of equal keys, into parts of few words and letters or of one group."""
    bounds = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
    start, longest = 0, 0
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        longest = max(longest, int(lengths[begin:end].max()))
        if begin > start and (end - start > SLICE_WORDS or (end - start) * longest > SLICE_LETTERS):
            yield start, begin
            start, longest = begin, int(lengths[begin:end].max())
    yield start, len(keys)


def near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words among rows (key, word, n) sorted by key: word, near, near_n, in both directions."""
    names = ["word", "near", "near_n"]

    def compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = rows["key"].to_numpy()
        # A word alone in its group has no partner there.
        shared = np.zeros(len(keys), bool)
        shared[1:] = keys[1:] == keys[:-1]
        shared[:-1] |= shared[1:]
        rows, keys = rows.filter(pa.array(shared)), keys[shared]
        if not len(keys):
            return
        words, n = rows["word"].to_pylist(), rows["n"].to_numpy()
        for start, end in slices(keys, np.array([len(w) for w in words])):
            table = letter_table(words[start:end])
            # Only a group larger than a slice takes more than one round.
            step = max(min(SLICE_WORDS, SLICE_LETTERS // table.shape[1]), 64)
            parts = [slice(at, min(at + step, end - start)) for at in range(0, end - start, step)]
            for queries in parts:
                for known in parts:
                    a, b = (x + start for x in one_letter_apart(table, queries, known))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([words[k] for k in a], pa.string()), pa.array([words[k] for k in b], pa.string()), pa.array(n[b], pa.int64())], names=names
                    )

    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([waiting, rows]) if waiting is not None else rows
        keys = rows["key"].to_numpy()
        # The last group may go on in the next batch.
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield from compared(rows.slice(0, last))
        waiting = rows.slice(last)
    if waiting is not None:
        yield from compared(waiting)


def near_pairs(words: DataFrame, pieces: int = PIECES) -> DataFrame:
    """All pairs of ``words`` (word, n) one letter apart: word, near, near_n. Pairs can occur more than once."""
    length = F.length("word")
    rests = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter")).select(
        "word", "n", "shorter", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece")
    )
    start, end = (F.floor(F.col("shorter") * (F.col("piece") + k) / pieces).cast("int") for k in (0, 1))
    rest = F.xxhash64("shorter", "piece", F.left("word", start), F.right("word", F.col("shorter") - end))
    # Words of like length lie together, so that a very long one doesn't widen the tables of others.
    key = F.shiftleft(F.least("shorter", F.lit(32767)).cast("long"), 48).bitwiseOR(F.shiftrightunsigned(rest, 16))
    return (
        rests.select(key.alias("key"), "word", "n").repartition("key").sortWithinPartitions("key")
        .mapInArrow(near_words, "word string, near string, near_n long")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms (word, form) ends. Each round doubles the steps taken."""
    links = written(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while links.where("moved").limit(1).count():
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = written(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return links.select("word", "root")


def spelling_variants(uses: DataFrame, least_length: int = LEAST_LENGTH, least_uses: int = LEAST_USES, ratio: int = FORM_RATIO) -> DataFrame:
    """One row per distinct word in ``uses`` (one row per use) with its usual form.

    * ``n``: uses of the word; words with fewer than ``least_uses`` or shorter than ``least_length`` are left out;
    * ``n_near``: words that differ from it by one letter inserted, deleted or replaced;
    * ``form``, ``form_n``: the most used of these, ties to the first in code-point order, if it is
      used at least ``ratio`` times as often, else null;
    * ``root``: the form of the form and so on, or the word itself.

    Null words are left out; other columns are ignored; no uses give no rows.
    """
    counts = uses.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_uses)
    words = written(counts, "words")
    near = near_pairs(words).groupBy("word").agg(
        F.size(F.collect_set("near")).cast("long").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("most")
    )
    usual = -F.col("most.minus") >= ratio * F.col("n")
    grouped = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("most.near")).alias("form"), F.when(usual, -F.col("most.minus")).alias("form_n"),
        ),
        "forms",
    )
    roots = last_forms(grouped.where("form IS NOT NULL"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
