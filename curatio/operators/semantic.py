"""Text vectors, k-means clusters and a 2-D map, on Spark ML.

The default encoder is a fixed text-to-vector map: lower-cased letter tokens hashed into a
fixed number of slots and L2-normalised. It runs as JVM feature transformers row by row, so
equal texts always get equal vectors. A caller can pass any other encoder with the same
interface (a function adding an ``embedding`` array column), for instance a ``mapInPandas`` step
that loads a sentence model once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Encoder = Callable[[DataFrame, str], DataFrame]

DEFAULT_DIMENSIONS = 256


def hashed_features(df: DataFrame, text_col: str, dimensions: int = DEFAULT_DIMENSIONS,
                    output_col: str = "_features") -> DataFrame:
    """Adds ``output_col`` (an ML vector): L2-normalised hashed counts of the text's letter tokens.

    The vectors stay sparse, which keeps k-means and PCA inputs small.
    """
    from pyspark.ml.feature import HashingTF, Normalizer

    toks = df.withColumn("_tokens", F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"\p{L}+"), 0))
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dimensions).transform(toks)
    return Normalizer(inputCol="_tf", outputCol=output_col, p=2.0).transform(tf).drop("_tokens", "_tf")


def hashed_encoder(df: DataFrame, text_col: str, dimensions: int = DEFAULT_DIMENSIONS) -> DataFrame:
    """Adds ``embedding`` (array<float>) from :func:`hashed_features`."""
    from pyspark.ml.functions import vector_to_array

    vec = hashed_features(df, text_col, dimensions, "_vec")
    return vec.withColumn("embedding", vector_to_array("_vec", "float32")).drop("_vec")


def batch_encoder(load_model: Callable[[], Callable[[list[str]], list]]) -> Encoder:
    """An encoder that runs a caller's text model over Arrow batches with ``mapInPandas``.

    ``load_model`` is called once per task (not per row) and returns a function from a list of
    texts to a list of vectors; the result is an ``embedding`` array column. Rows keep their
    partitioning, so the model runs where the data is.
    """

    def encode(df: DataFrame, text_col: str) -> DataFrame:
        from pyspark.sql import types as T

        schema = T.StructType(df.schema.fields + [T.StructField("embedding", T.ArrayType(T.FloatType()), True)])

        def run(batches):
            model = load_model()
            for pdf in batches:
                vectors = model(pdf[text_col].tolist())
                pdf["embedding"] = [[float(x) for x in v] for v in vectors]
                yield pdf

        return df.mapInPandas(run, schema)

    return encode


def as_features(vectors: DataFrame) -> DataFrame:
    """Ensure an ML vector column ``_features``, converting an ``embedding`` array when needed."""
    from pyspark.ml.functions import array_to_vector

    if "_features" in vectors.columns:
        return vectors
    return vectors.withColumn("_features", array_to_vector("embedding"))


def has_text(c: str):
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != F.lit(""))


def cluster_count(n: int, max_k: int = 20, per_cluster: int = 200) -> int:
    """``min(max_k, max(2, n // per_cluster))``."""
    return min(max_k, max(2, n // per_cluster))


def kmeans_labels(vectors: DataFrame, key_col: str, k: int, seed: int = 0, weight_col: str | None = None,
                  max_iter: int = 20, slices: int = 32) -> DataFrame:
    """Fits k-means on ``embedding`` (or ready ``_features``) and returns ``key_col, cluster`` with labels renumbered densely.

    Renumbering by first appearance of the fitted centre index keeps every label in use even
    when the fit leaves a centre empty. Rows are dealt by ``key_col`` to ``slices`` sorted partitions
    first, so that labels depend on the data and the seed, not on how the session partitions.
    """
    from pyspark.ml.clustering import KMeans

    data = as_features(vectors).repartition(slices, key_col).sortWithinPartitions(key_col)
    km = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_c", maxIter=max_iter)
    if weight_col:
        km = km.setWeightCol(weight_col)
    model = km.fit(data)
    pred = model.transform(data).select(key_col, "_c")
    used = sorted(r["_c"] for r in pred.select("_c").distinct().collect())  # at most k values
    relabel = F.create_map(*[x for i, c in enumerate(used) for x in (F.lit(c), F.lit(i))])
    return pred.select(key_col, relabel[F.col("_c")].cast("int").alias("cluster"))


def pca_2d(vectors: DataFrame, key_col: str) -> DataFrame:
    """Two principal-component coordinates (``x``, ``y``) per vector."""
    from pyspark.ml.feature import PCA
    from pyspark.ml.functions import vector_to_array

    data = as_features(vectors)
    model = PCA(k=2, inputCol="_features", outputCol="_pc").fit(data)
    out = model.transform(data).withColumn("_xy", vector_to_array("_pc"))
    return out.select(key_col, F.col("_xy")[0].alias("x"), F.col("_xy")[1].alias("y"))
