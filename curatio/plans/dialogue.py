"""Jobs over the game-dialogue corpus: profiles, text hygiene, cleaning and corpus statistics.

Table: ``dialogue_lines``, one row per exported record with twelve text columns; ``text_content``
holds the line with bracketed stage directions, quotes, control characters and odd spacing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.functions.text import (
    BRACKET_PATTERNS,
    CONTROL_CHARS,
    WHITESPACE,
    clean_dialogue_text,
    nfc,
    sentence_count,
    space_tokens,
    word_count,
)
from curatio.functions.values import is_blank
from curatio.functions.words import senses_array
from curatio.operators import profile
from curatio.operators.ranking import top_k, top_k_per_group
from curatio.sources.tables import read_table

DIALOGUE_COLUMNS = ["signature", "file_name", "formID", "editorID", "text_content", "content_source", "name",
                    "topic", "quest", "topLevelPath", "additional_content", "speaker"]


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dialogue_lines")


def cleaned_of(df: DataFrame) -> DataFrame:
    """Adds ``clean_text`` and ``paratext`` to every row."""
    text, para = clean_dialogue_text("_composed")  # a column of its own: composed once for both results
    return df.withColumn("_composed", nfc("text_content")).withColumns({"clean_text": text, "paratext": para}).drop("_composed")


def dialogue_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's position, type, the row count and its non-null count: the first look at an export."""
    return profile.schema_profile(lines(spark, folder))


def dialogue_null_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Column pairs whose missing values go together (|r| of null indicators above 0.5), to spot fields filled as a block."""
    return profile.null_correlation(lines(spark, folder))


def dialogue_null_by_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Per record signature: lines, how often the speaker is known, and how many distinct topics it spans."""
    df = lines(spark, folder)
    return df.groupBy("signature").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count("speaker").alias("speaker_non_null"),
        F.avg(F.col("speaker").isNull().cast("double")).alias("speaker_null_fraction"),
        F.count_distinct("topic").alias("distinct_topics"),
    )


def dialogue_length_by_signature(spark: SparkSession, folder: str) -> DataFrame:
    """Character and word length statistics of the stored text per signature (null text is empty)."""
    df = lines(spark, folder).select(
        "signature",
        F.char_length(F.coalesce("text_content", F.lit(""))).alias("chars"),
        word_count("text_content").alias("words"),
    )
    return df.groupBy("signature").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("chars").alias("mean_chars"),
        F.percentile("chars", 0.5).alias("median_chars"),
        F.min("chars").cast("long").alias("min_chars"),
        F.max("chars").cast("long").alias("max_chars"),
        F.stddev_samp("chars").alias("std_chars"),
        F.avg("words").alias("mean_words"),
        F.sum("words").cast("long").alias("total_words"),
    )


def dialogue_text_hygiene(spark: SparkSession, folder: str) -> DataFrame:
    """Rows holding control characters and rows starting with white space, the dirt that cleaning must remove."""
    df = lines(spark, folder)
    t = F.col("text_content")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(t.rlike(CONTROL_CHARS), F.lit(False))).alias("control_rows"),
        F.count_if(F.coalesce(t.rlike("^" + WHITESPACE), F.lit(False))).alias("leading_space_rows"),
    )


def dialogue_bracket_census(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with, and total non-overlapping occurrences of, each bracket kind, in one pass."""
    df = lines(spark, folder).where(F.col("text_content").isNotNull())
    counts = {k: F.regexp_count("text_content", F.lit(p)) for k, p in BRACKET_PATTERNS.items()}
    agg = df.agg(*[x for k, c in counts.items() for x in (
        F.count_if(c > 0).alias(f"{k}_rows"), F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(f"{k}_occ"))])
    entries = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_rows").alias("rows"),
                                 F.col(f"{k}_occ").alias("occurrences")) for k in BRACKET_PATTERNS])
    return agg.select(F.inline(entries))


def dialogue_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, lower-cased text per line, with bracketed stage directions moved to ``paratext``."""
    return cleaned_of(lines(spark, folder)).select("formID", "signature", "clean_text", "paratext")


def dialogue_sentence_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences per line and words per sentence on the cleaned text (0 sentences for empty text)."""
    df = cleaned_of(lines(spark, folder))
    words = F.size(space_tokens("clean_text"))
    sentences = F.when(F.col("clean_text") == "", F.lit(0)).otherwise(sentence_count("clean_text"))
    out = df.select("formID", sentences.alias("sentences"), words.cast("int").alias("words"))
    return out.withColumn(
        "words_per_sentence",
        F.when(F.col("sentences") == 0, F.col("words").cast("double")).otherwise(F.col("words") / F.col("sentences")),
    )


def tokens_of(df: DataFrame) -> DataFrame:
    """One row per space-separated token of the cleaned text, repeats included."""
    return cleaned_of(df).select(F.explode(space_tokens("clean_text")).alias("token"))


def token_counts_of(df: DataFrame) -> DataFrame:
    return tokens_of(df).groupBy("token").agg(F.count(F.lit(1)).alias("frequency"))


def dialogue_vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus vocabulary: tokens, types, type-token ratio and words seen once, on cleaned text."""
    counts = token_counts_of(lines(spark, folder))
    agg = counts.agg(
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("types"),
        F.count_if(F.col("frequency") == 1).alias("hapax"),
    )
    return agg.select(
        "tokens", "types",
        F.try_divide(F.col("types").cast("double"), F.col("tokens")).alias("ttr"),
        "hapax",
        F.try_divide(F.col("hapax").cast("double"), F.col("types")).alias("hapax_share"),
    )


def dialogue_zipf_ranks(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent cleaned tokens with rank and frequency, for a Zipf plot."""
    counts = token_counts_of(lines(spark, folder))
    return top_k(counts, [F.col("frequency").desc(), F.col("token").asc()], k).select(
        F.col("rank").cast("int"), "token", "frequency"
    )


def english_stop_words() -> list[str]:
    """Spark ML's default English stop-word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def dialogue_top_content_tokens(spark: SparkSession, folder: str, stop_words: list[str] | None = None,
                                k: int = 20) -> DataFrame:
    """Most frequent tokens once stop words (compared ignoring case) are removed; repeats are kept."""
    words = sorted({w.lower() for w in (stop_words if stop_words is not None else english_stop_words())})
    toks = tokens_of(lines(spark, folder)).where(~F.lower("token").isin(*words)) if words else tokens_of(lines(spark, folder))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("frequency"))
    return top_k(counts, [F.col("frequency").desc(), F.col("token").asc()], k).select(
        F.col("rank").cast("int"), "token", "frequency"
    )


def dialogue_top_mix(spark: SparkSession, folder: str, speakers: int = 10, topics: int = 5) -> DataFrame:
    """For the most talkative speakers, their main topics as shares of all their lines.

    The speaker totals are computed before the per-speaker topic cut, so shares are of the whole
    speaker, null topics included.
    """
    df = lines(spark, folder).where(F.col("speaker").isNotNull())
    per_speaker = df.groupBy("speaker").agg(F.count(F.lit(1)).alias("_all"))
    top = top_k(per_speaker, [F.col("_all").desc(), F.col("speaker").asc()], speakers, "speaker_rank")
    pairs = df.where(F.col("topic").isNotNull()).join(top.select("speaker"), "speaker", "left_semi").groupBy(
        "speaker", "topic").agg(F.count(F.lit(1)).alias("rows"))
    best = top_k_per_group(pairs, ["speaker"], [F.col("rows").desc(), F.col("topic").asc()], topics, "topic_rank")
    return best.join(top, "speaker").select(
        "speaker", F.col("speaker_rank").cast("int"), "topic", F.col("topic_rank").cast("int"), "rows",
        (F.col("rows") / F.col("_all")).alias("share"),
    )


def clean_export_of(df: DataFrame) -> DataFrame:
    out = cleaned_of(df)
    return out.select(
        *DIALOGUE_COLUMNS, "clean_text", "paratext",
        F.char_length("clean_text").cast("int").alias("chars"),
        F.size(space_tokens("clean_text")).cast("int").alias("words"),
    )


def dialogue_clean_export(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned corpus with length features (see :func:`export_clean_corpus` for the CSV write)."""
    return clean_export_of(lines(spark, folder))


def export_clean_corpus(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Write the cleaned corpus as headered UTF-8 CSV and return it read back with the same schema."""
    from curatio.sources.files import read_csv_export, write_csv

    df = dialogue_clean_export(spark, folder)
    write_csv(df, out_path)
    return read_csv_export(spark, out_path, df.schema)


def dialogue_speaker_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Per known speaker: tokens, distinct tokens and type-token ratio of their cleaned lines."""
    df = cleaned_of(lines(spark, folder).where(F.col("speaker").isNotNull()))
    toks = df.select("speaker", F.explode(space_tokens("clean_text")).alias("token"))
    per_type = toks.groupBy("speaker", "token").agg(F.count(F.lit(1)).alias("_n"))
    out = per_type.groupBy("speaker").agg(F.sum("_n").cast("long").alias("tokens"), F.count(F.lit(1)).alias("types"))
    speakers = df.select("speaker").distinct()
    return speakers.join(out, "speaker", "left").select(
        "speaker", F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("types", F.lit(0)).cast("long").alias("types"),
        F.try_divide(F.col("types").cast("double"), F.col("tokens")).alias("ttr"),
    )


def branches_of(df: DataFrame) -> DataFrame:
    """Numbered branches of the rows of ``df``, repeated rows counted once."""
    text = F.when(F.col("signature") == "INFO", F.col("text_content")).when(
        F.col("signature") == "MESG", F.col("additional_content"))
    kind = F.when(F.col("signature") == "INFO", "response").otherwise("button")
    kept = df.select(*DIALOGUE_COLUMNS).distinct().select("quest", "topic", "formID", "speaker", kind.alias("kind"),
                                                          senses_array(text).alias("_parts"))
    return kept.select("quest", "topic", "formID", "speaker", "kind", F.size("_parts").alias("branches"),
                       F.posexplode("_parts").alias("_at", "branch_text")).select(
        "quest", "topic", "formID", "speaker", "kind", (F.col("_at") + 1).alias("branch_no"), "branches", "branch_text")


def dialogue_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and menu buttons, stored joined by ``|``, as numbered branches with their quest and topic."""
    return branches_of(lines(spark, folder))


def keyness(mine: Column, others: Column, all_mine: Column, all_others: Column) -> Column:
    """Log-likelihood ratio of a word's use by one speaker against its use by all others."""
    share = (mine + others) / (all_mine + all_others)
    return 2 * (mine * F.log(mine / (all_mine * share)) + F.when(others > 0, others * F.log(others / (all_others * share))).otherwise(0.0))


def dialogue_speaker_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each speaker's lines most apart from everyone else's, by log-likelihood.

    Uses are counted per speaker and word before anything else, so long speeches and common words are
    a row each from then on.
    """
    spoken = cleaned_of(lines(spark, folder).where(~is_blank("speaker"))).select("speaker", F.explode(space_tokens("clean_text")).alias("token"))
    uses = spoken.groupBy("speaker", "token").agg(F.count(F.lit(1)).alias("uses"))
    per_token = uses.groupBy("token").agg(F.sum("uses").alias("_token"))
    per_speaker = uses.groupBy("speaker").agg(F.sum("uses").alias("_mine"))
    total = per_speaker.agg(F.sum("_mine").alias("_all"))
    rows = uses.join(per_token, "token").join(per_speaker.crossJoin(F.broadcast(total)), "speaker").select(
        "speaker", "token", "uses", (F.col("_token") - F.col("uses")).alias("other_uses"), "_mine", (F.col("_all") - F.col("_mine")).alias("_others")
    )
    apart = rows.where((F.col("_others") > 0) & (F.col("uses") / F.col("_mine") > F.try_divide("other_uses", "_others"))).withColumn(
        "keyness", keyness(*[F.col(c) for c in ("uses", "other_uses", "_mine", "_others")])
    )
    return top_k_per_group(apart, ["speaker"], [F.col("keyness").desc(), F.col("token").asc()], k).select(
        "speaker", F.col("rank").cast("int"), "token", "uses", "other_uses", "keyness"
    )
