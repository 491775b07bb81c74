"""Language identification with a string kernel on character n-grams.

Two texts are alike by the n-grams (1 to 3 bytes of lower-cased UTF-8, everything but letters being
one separator) that both contain, whatever their counts: per n, the number of shared ones over the
geometric mean of the numbers that each text has, and over all n the mean. Landmark texts span the
kernel's feature space (Nyström), and ridge regression in it over all labelled texts, one language
against the rest, gives a score per language. Tasks only add up counts and products of their texts,
whose size doesn't depend on how many there are. As the kernel is a product of presence vectors, landmarks and regression fold
into one matrix: a batch of texts is scored by one matrix product per n.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.llm.shared import release_memory, written

# Texts per language that span the feature space; the regression in it takes all labelled texts.
LANDMARKS_PER_LANGUAGE = 100
# n-grams of each length that the kernel compares: the most widespread in the labelled texts.
MOST_NGRAMS = 16_000
RIDGE = 1e-2
UNDETERMINED = "und"
# The least score of a known language: the one that all but this share of labelled texts reach, times
# a margin for texts that are odder than those.
BELOW_LEAST = 0.001
LEAST_MARGIN = 0.8

LENGTHS = (1, 2, 3)
SYMBOL_BITS = 7
# Bytes and texts whose presence matrix is built at once.
BYTES_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 64


def _symbols() -> np.ndarray:
    """Symbol of each byte: 0 separates, then the letters a-z, then the bytes of non-ASCII characters."""
    symbols = np.zeros(256, "int32")
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    symbols[0x80:] = 27 + np.arange(128) % 101
    return symbols


SYMBOLS = _symbols()


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_codes(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For slices of all texts in turn: the text of each place, and per length the code of its n-gram.

    A text of any length passes in slices of bounded size. Codes with two separators in a row are 0.
    """
    raw = [f" {text.lower()} ".encode("utf-8", "replace") for text in texts]
    owner = np.repeat(np.arange(len(raw), dtype="int64"), [len(r) for r in raw])
    symbols = SYMBOLS[np.frombuffer(b"".join(raw), "uint8")]
    for start in range(0, len(symbols), BYTES_AT_ONCE):
        part = symbols[start : start + BYTES_AT_ONCE + LENGTHS[-1] - 1]
        codes, code = [part], part
        for n in LENGTHS[1:]:
            code = (code[:-1] << SYMBOL_BITS) | part[n - 1 :]
            codes.append(code)
        yield owner[start : start + BYTES_AT_ONCE], [c[:BYTES_AT_ONCE] for c in codes]


def spaced(code: np.ndarray, n: int) -> np.ndarray:
    """Which codes of length n hold two separators in a row, as between two texts, or are one alone."""
    mask = (1 << SYMBOL_BITS) - 1
    parts = [(code >> (SYMBOL_BITS * k)) & mask for k in range(n)]
    return (code == 0) | np.any([(a | b) == 0 for a, b in zip(parts, parts[1:])] or [code == 0], axis=0)


@dataclass
class LanguageModel:
    """``places[n]``: column of each n-gram code (0: none); ``weights[n]``: columns by languages."""

    languages: list[str]
    places: list[np.ndarray]
    weights: list[np.ndarray]

    def presence(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Per length, which n-grams of the model each text contains, as rows of zeros and ones."""
        found = [np.zeros((len(texts), int(p.max()) + 1), "float32") for p in self.places]
        for owner, codes in ngram_codes(texts):
            for place, code, rows in zip(self.places, codes, found):
                rows.reshape(-1)[owner[: len(code)] * rows.shape[1] + place[code]] = 1
        for rows in found:
            rows[:, 0] = 0
        return found

    def features(self, texts: Sequence[str]) -> np.ndarray:
        """A row per text; the product of two rows is the kernel of their texts."""
        blocks = self.presence(texts)
        for rows in blocks:
            rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1) * len(LENGTHS))
        return np.hstack(blocks)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        total = np.zeros((len(texts), len(self.languages)), "float32")
        for rows, weights in zip(self.presence(texts), self.weights):
            # The last column of the weights is one, so the product also counts each text's n-grams.
            product = rows @ weights
            total += product[:, :-1] / np.sqrt(np.maximum(product[:, -1:], 1))
        return total

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without a letter or a learnt language."""
        names, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        usable = [k for k, text in enumerate(texts) if self.languages and has_letter(text)]
        for at in range(0, len(usable), TEXTS_AT_ONCE):
            some = usable[at : at + TEXTS_AT_ONCE]
            scores = self.scores([texts[k] for k in some])
            for k, language, score in zip(some, scores.argmax(axis=1), scores.max(axis=1)):
                names[k], best[k] = self.languages[language], min(1.0, max(0.0, float(score)))
        return names, best


def _widespread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts that hold each n-gram, and as n = 0 the number of texts of each language."""
    spread, languages = [np.zeros(1 << (SYMBOL_BITS * n), "int64") for n in LENGTHS], Counter()
    noted = np.zeros(len(spread[-1]), "int64")
    for batch in batches:
        languages.update(batch.column(1).to_pylist())
        for text in batch.column(0):
            slices = [codes for _, codes in ngram_codes([text.as_py()])]
            for k, counts in enumerate(spread):
                codes = np.concatenate([part[k] for part in slices])
                # Of equal codes only the one at the place noted last counts.
                places = np.arange(len(codes))
                noted[codes] = places
                counts[codes[noted[codes] == places]] += 1
    names = ["n", "code", "language", "texts"]
    for n, counts in zip(LENGTHS, spread):
        codes = np.flatnonzero(counts)
        codes = codes[~spaced(codes, n)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(codes), n, "int32")), pa.array(codes), pa.nulls(len(codes), pa.string()), pa.array(counts[codes])], names=names
        )
    nothing = np.zeros(len(languages), "int64")
    yield pa.RecordBatch.from_arrays(
        [pa.array(nothing.astype("int32")), pa.array(nothing), pa.array(list(languages), pa.string()), pa.array(list(languages.values()), pa.int64())],
        names=names,
    )
    release_memory()


def _products(model: LanguageModel, landmarks: Sequence[str], texts_of: dict[str, int]):
    """Sums over texts of the products of their kernels with each two landmarks, and with each landmark and language."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = model.features(landmarks).T
        # Languages count alike, however many texts each has.
        wanted = {name: row / texts_of[name] for name, row in zip(model.languages, np.eye(len(model.languages)))}
        total = np.zeros((len(landmarks), len(landmarks) + len(wanted)))
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts, languages = (c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)
                kernel = (model.features(texts) @ marks).astype("float64")
                target = np.stack([wanted[x] for x in languages])
                total += kernel.T @ np.hstack([target.sum(axis=1, keepdims=True) * kernel, target])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total), pa.list_(pa.float64()))], names=["landmark", "sums"])
        release_memory()

    return products


def _added(rows: pa.Table) -> pa.Table:
    parts = np.array(rows.column("sums").to_pylist())
    # Sorted, as sums of fractions depend on their order.
    return pa.table({"landmark": rows.column("landmark")[:1], "sums": pa.array([np.sort(parts, axis=0).sum(axis=0)], pa.list_(pa.float64()))})


def labelled_texts(labelled: DataFrame, per_language: int, key: str, text: str, language: str) -> tuple[list[str], list[str]]:
    """At most ``per_language`` texts of each language, picked by the hash of their key, and their languages."""
    order = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
    picked = (
        labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
        .select(key, language)
        .withColumn("_place", F.row_number().over(order))
        .where(F.col("_place") <= per_language)
        .select(key)
    )
    # The limit per language bounds what is broadcast.
    rows = labelled.join(F.broadcast(picked), key, "left_semi").select(text, language, key).where(F.col(language).isNotNull()).collect()
    rows.sort(key=lambda r: (str(r[2]), r[1], r[0] or ""))
    return [r[0] for r in rows], [r[1] for r in rows]


def learn(labelled: DataFrame, landmarks: int = LANDMARKS_PER_LANGUAGE, ridge: float = RIDGE, key: str = "doc_id",
          text: str = "text", language: str = "lang") -> LanguageModel:
    """Fits a model on all labelled texts; those without a letter teach nothing."""
    known = labelled.where(F.col(language).isNotNull() & F.regexp_like(text, F.lit(r"\p{L}")))
    marks, of = labelled_texts(known, landmarks, key, text, language)
    names = sorted(set(of))
    if not names:
        return LanguageModel([], [], [])
    taught = known.where(F.col(language).isin(names)).select(text, language)
    order = Window.partitionBy("n").orderBy(F.desc("texts"), "code")
    counts = (
        taught.mapInArrow(_widespread, "n int, code long, language string, texts long")
        .groupBy("n", "code", "language").agg(F.sum("texts").alias("texts"))
        .withColumn("place", F.row_number().over(order))
        .where((F.col("n") == 0) | (F.col("place") <= MOST_NGRAMS))
        .toPandas()
    )
    model = LanguageModel(names, [], [])
    for n in LENGTHS:
        kept = counts[counts["n"] == n]
        place = np.zeros(1 << (SYMBOL_BITS * n), "uint16")
        place[kept["code"].to_numpy()] = kept["place"].to_numpy()
        model.places.append(place)
    few = counts[counts["n"] == 0]
    sums = (
        taught.mapInArrow(_products(model, marks, dict(zip(few["language"], few["texts"]))), "landmark long, sums array<double>")
        .groupBy("landmark").applyInArrow(_added, "landmark long, sums array<double>").collect()
    )
    total = np.array([r["sums"] for r in sorted(sums, key=lambda r: r["landmark"])])
    spanning = model.features(marks).astype("float64")
    values, vectors = np.linalg.eigh(spanning @ spanning.T)
    good = values > 1e-8 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    gram = root.T @ total[:, : len(marks)] @ root + ridge * np.eye(root.shape[1])
    folded = spanning.T @ (root @ np.linalg.solve(gram, root.T @ total[:, len(marks) :])) / np.sqrt(len(LENGTHS))
    widths = [int(p.max()) + 1 for p in model.places]
    for part in np.split(folded, np.cumsum(widths)[:-1]):
        model.weights.append(np.hstack([part, np.ones((len(part), 1))]).astype("float32"))
    return model


def least_score(labelled: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang") -> float:
    """The score below which a text is in none of the model's languages.

    ``labelled``: texts that the model hasn't learnt from. All that are judged right set the bound;
    without any it is 0.
    """
    judged = identify(labelled.where(F.col(language).isNotNull()).select(text, language), model, text)
    right = written(judged.where(F.col("lang_pred") == F.col(language)).select("score"), "scores")
    n = right.count()
    # Only the lowest scores, up to the one asked for, are put in order.
    return LEAST_MARGIN * right.orderBy("score").offset(int(BELOW_LEAST * (n - 1))).first()["score"] if n else 0.0


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1), judged on the whole text alone.

    A text that is null or has no letter gets ``und`` and 0. Columns of these names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    at_text = kept.columns.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                names, scores = model.predict(part.column(at_text).to_pylist())
                columns = [*part.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(predict, schema)


def held_out(key: Column) -> Column:
    """Rows kept for testing: a quarter of all keys, by their checksum."""
    return F.crc32(key.cast("string")) % 4 == 2
