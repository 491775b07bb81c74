"""Lexicon jobs against their reference SQL, on the sf0.01 tables and on the small odd-row copy."""

from __future__ import annotations

import os

import pytest

from curatio.plans import lexicon
from curatio.plans import lexicon_sql as sql
from tests.compare import assert_same, duckdb_over

CASES = [
    (lexicon.lexicon_sentinels, sql.SENTINELS),
    (lexicon.lexicon_duplicate_counts, sql.DUPLICATE_COUNTS),
    (lexicon.lexicon_duplicate_groups, sql.DUPLICATE_GROUPS),
    (lexicon.lexicon_text_describe, sql.TEXT_DESCRIBE),
    (lexicon.lexicon_quality_coverage, sql.QUALITY_COVERAGE),
    (lexicon.lexicon_variants_per_lemma, sql.VARIANTS_PER_LEMMA),
    (lexicon.lexicon_gender_sense_crosstab, sql.GENDER_SENSE_CROSSTAB),
    (lexicon.lexicon_frequency_bins, sql.FREQUENCY_BINS),
    (lexicon.lexicon_length_quartile_bins, sql.LENGTH_QUARTILE_BINS),
    (lexicon.lexicon_multi_feature_outliers, sql.MULTI_FEATURE_OUTLIERS),
    (lexicon.lexicon_feature_correlation, sql.FEATURE_CORRELATION),
    (lexicon.lexicon_flow_edges, sql.FLOW_EDGES),
    (lexicon.lexicon_word_shape, sql.WORD_SHAPE),
    (lexicon.lexicon_split_senses, sql.SPLIT_SENSES),
    (lexicon.lexicon_affix_counts, sql.AFFIX_COUNTS),
    (lexicon.lexicon_char_frequency, sql.CHAR_FREQUENCY),
    (lexicon.lexicon_char_ngrams, sql.CHAR_NGRAMS),
    (lexicon.lexicon_top_suffixes_by_gender, sql.TOP_SUFFIXES_BY_GENDER),
    (lexicon.lexicon_provenance_score, sql.PROVENANCE_SCORE),
    (lexicon.lexicon_suffix_search, sql.SUFFIX_SEARCH),
    (lexicon.lexicon_lexical_diversity, sql.LEXICAL_DIVERSITY),
    (lexicon.lexicon_ngram_totals, sql.NGRAM_TOTALS),
    (lexicon.lexicon_top_ngrams, sql.TOP_NGRAMS),
    (lexicon.lexicon_lemma_frequencies, sql.LEMMA_FREQUENCIES),
    (lexicon.lexicon_frequency_quintiles, sql.FREQUENCY_QUINTILES),
    (lexicon.lexicon_rarest_words, sql.RAREST_WORDS),
    (lexicon.lexicon_sense_density_by_rarity, sql.SENSE_DENSITY_BY_RARITY),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder_name, job, query):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    assert_same(job(spark, folder), duckdb_over(folder), query)
