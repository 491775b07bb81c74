"""Part-of-speech tags from a hidden Markov model that is trained on untagged text.

Training alternates between two steps. Tasks work out how often, under the current model, each tag
is expected with each kind of word and after each other tag; the driver turns the sums into the next
model. Words are told apart by a table of fixed size: listed words by themselves, all others by their
ending. So what the driver and the tasks hold doesn't grow with the text, and unseen words get tags too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.operators.ranking import top_k

ENDING_LETTERS = 3
# Commoner endings have a row of their own in the table; the others share one.
ENDINGS = 2000
ROUNDS = 6
# Weight of the first guess in every round, so that tags keep their meaning.
PRIOR_WEIGHT = 0.5
# Texts worked on at once, those of like length together.
TEXTS_AT_ONCE = 256


@dataclass
class Tagger:
    """``kinds`` numbers listed words and endings (the last number is for all others); the arrays hold probabilities."""

    tags: list[str]
    kinds: dict[str, int]
    start: np.ndarray
    follows: np.ndarray
    holds: np.ndarray

    def kind(self, word: str) -> int:
        return self.kinds.get(word, self.kinds.get("-" + word[-ENDING_LETTERS:], len(self.kinds)))

    def groups(self, texts: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Texts in groups, longest first: their places, lengths, and kinds of words as a padded table."""
        lengths = np.array([len(t or ()) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        for at in range(0, len(order), TEXTS_AT_ONCE):
            places = order[at : at + TEXTS_AT_ONCE]
            table = np.zeros((len(places), lengths[places[0]]), "int64")
            for row, place in enumerate(places):
                table[row, : lengths[place]] = [self.kind(w) for w in texts[place]]
            yield places, lengths[places], table

    def expected(self, texts: list[list[str]]) -> np.ndarray:
        """Expected numbers of tags at the start, after each other and with each kind of word, in one row."""
        start, follows, holds = np.zeros_like(self.start), np.zeros_like(self.follows), np.zeros_like(self.holds)
        for _, lengths, table in self.groups(texts):
            ahead = np.zeros((*table.shape, len(self.tags)))
            for t in range(table.shape[1]):
                n = np.count_nonzero(lengths > t)
                now = (ahead[:n, t - 1] @ self.follows if t else self.start) * self.holds[:, table[:n, t]].T
                ahead[:n, t] = now / now.sum(axis=1, keepdims=True)
            rest = np.ones((len(table), len(self.tags)))
            for t in reversed(range(table.shape[1])):
                n = np.count_nonzero(lengths > t)
                share = ahead[:n, t] * rest[:n]
                share /= share.sum(axis=1, keepdims=True)
                for tag in range(len(self.tags)):
                    holds[tag] += np.bincount(table[:n, t], share[:, tag], minlength=holds.shape[1])
                if t == 0:
                    start += share.sum(axis=0)
                    break
                later = self.holds[:, table[:n, t]].T * rest[:n]
                both = ahead[:n, t - 1, :, None] * self.follows * later[:, None, :]
                follows += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
                rest[:n] = later @ self.follows.T
                rest[:n] /= rest[:n].sum(axis=1, keepdims=True)
        return np.concatenate([start, follows.ravel(), holds.ravel()])

    def best(self, texts: list[list[str]]) -> list[list[str]]:
        """The likeliest tags of each text as a whole."""
        found: list[list[str]] = [[] for _ in texts]
        start, follows, holds = (np.log(x) for x in (self.start, self.follows, self.holds))
        for places, lengths, table in self.groups(texts):
            score, back = start + holds[:, table[:, 0]].T, np.zeros((*table.shape, len(self.tags)), "int64")
            for t in range(1, table.shape[1]):
                n = np.count_nonzero(lengths > t)
                paths = score[:n, :, None] + follows
                back[:n, t] = paths.argmax(axis=1)
                score[:n] = paths.max(axis=1) + holds[:, table[:n, t]].T
            for row, place in enumerate(places):
                tag, chosen = int(score[row].argmax()), []
                for t in reversed(range(lengths[row])):
                    chosen.append(self.tags[tag])
                    tag = int(back[row, t, tag])
                found[place] = chosen[::-1]
        return found


def learn_tagger(texts: DataFrame, tokens: str, tags: list[str], listed: Iterable[str], guess: Callable[[str], list[float]],
                 rounds: int = ROUNDS) -> Tagger:
    """Learns from ``tokens``, an array of words per row; read once per round, so store it before.

    ``listed`` words have a kind of their own. ``guess`` gives the first probabilities of all tags for
    a listed word or for an ending such as ``-eux``; none may be 0 for every kind. Rows that are null or
    empty teach nothing; without any text the first guess is the model.
    """
    listed = sorted(set(listed))
    words = texts.select(F.explode(tokens).alias("word")).where(~F.col("word").isin(*listed) if listed else F.lit(True))
    endings = words.groupBy(F.right("word", F.lit(ENDING_LETTERS)).alias("ending")).agg(F.count(F.lit(1)).alias("n"))
    common = [f"-{r.ending}" for r in top_k(endings, [F.col("n").desc(), F.col("ending")], ENDINGS).collect()]
    names = [*listed, *common, "-"]
    prior = np.array([guess(name) for name in names]).T
    even = np.full(len(tags), 1 / len(tags))
    model = Tagger(tags, {name: k for k, name in enumerate(names[:-1])}, even, np.tile(even, (len(tags), 1)), prior / prior.sum(axis=1, keepdims=True))
    for _ in range(rounds):
        model = next_model(texts, tokens, model, prior)
    return model


def next_model(texts: DataFrame, tokens: str, model: Tagger, prior: np.ndarray) -> Tagger:
    """The model that fits what ``model`` expects in the texts."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((model.expected(batch.column(0).to_pylist()) for batch in batches), np.zeros(1))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["counts"])

    parts = texts.select(tokens).mapInArrow(expect, "counts array<double>").select(F.posexplode("counts").alias("at", "n"))
    n = len(model.tags)
    counts = np.zeros(n + n * n + prior.size)
    for row in parts.groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] = row["n"]
    start, follows, holds = counts[:n] + 1, counts[n : n + n * n].reshape(n, n) + 1, counts[n + n * n :].reshape(prior.shape)
    # The first guess counts in proportion to how often each kind of word occurs, and once at least.
    holds = holds + prior * (PRIOR_WEIGHT * holds.sum(axis=0) + 1)
    return Tagger(model.tags, model.kinds, start / start.sum(), follows / follows.sum(axis=1, keepdims=True), holds / holds.sum(axis=1, keepdims=True))


def tag_tokens(texts: DataFrame, tokens: str, tagger: Tagger) -> DataFrame:
    """Adds ``tags``, one per word of ``tokens``, chosen for each text as a whole."""
    schema = T.StructType([*texts.schema.fields, T.StructField("tags", T.ArrayType(T.StringType()))])
    place = texts.columns.index(tokens)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = pa.array(tagger.best(batch.column(place).to_pylist()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, tags], names=[*batch.schema.names, "tags"])

    return texts.mapInArrow(tag, schema)
