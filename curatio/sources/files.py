"""CSV and Parquet files: tolerant scans, headered exports and one-row JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that CSV reads treat as missing, besides an empty field.
DEFAULT_NULL_TOKENS = ("", "NaN", "nan")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
             encoding: str = "UTF-8", multiline: bool = True) -> DataFrame:
    """Headered CSV with an explicit schema (or all text), quoted fields and quoted newlines.

    ``encoding`` takes Java names, such as ``ISO-8859-1`` for Latin-1 files.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
    reader = reader.option("multiLine", multiline).option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_scan_or_empty(spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None,
                      sep: str = ",", encoding: str = "UTF-8", null_tokens=DEFAULT_NULL_TOKENS) -> DataFrame:
    """Like :func:`csv_scan`, but a path that does not exist gives an empty table of ``schema``.

    Only a missing path is forgiven; any other read error is raised. Listed null tokens become null
    in text columns, and ``columns`` keeps a subset.
    """
    from pyspark.errors import AnalysisException

    try:
        df = csv_scan(spark, path, schema, sep, encoding)
        df.schema  # resolve the path now
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        df = spark.createDataFrame([], schema)
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    df = df.withColumns({c: F.when(F.col(c).isin(*null_tokens), F.lit(None)).otherwise(F.col(c)) for c in text_cols})
    return df.select(*columns) if columns else df


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs as JSON text, since CSV holds only scalars."""
    complex_types = (T.ArrayType, T.MapType, T.StructType)
    return df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, complex_types) else F.col(f.name)
          for f in df.schema.fields]
    )


def write_csv(df: DataFrame, path: str, quote_all: bool = False, mode: str = "errorifexists") -> None:
    """Headered UTF-8 CSV; fields holding the separator, quotes or newlines are quoted (quotes doubled).

    White space and control characters at the ends of a field are kept, so the file reads back
    to the same rows with :func:`read_csv_export`.
    """
    (
        _csv_ready(df).write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# Null marker for reading exports back. The writer leaves nulls unquoted-empty and writes empty
# strings as "", and this marker (which no field holds) lets the reader keep the two apart.
_EXPORT_NULL_MARKER = "\u0000\u0001null\u0001\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read back a directory written by :func:`write_csv`: nulls stay null and empty text stays empty."""
    reader = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return reader.option("nullValue", _EXPORT_NULL_MARKER).option("encoding", "UTF-8").schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Snappy Parquet, optionally partitioned by columns such as a year."""
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_row(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A one-row result (such as a coverage manifest) as a JSON document in a one-file folder."""
    df.coalesce(1).write.mode(mode).json(path)
