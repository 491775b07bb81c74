"""Dialogue jobs against their reference SQL, on the sf0.01 tables and on the small odd-row copy."""

from __future__ import annotations

import os

import pytest

from curatio.plans import dialogue
from curatio.plans import dialogue_sql as sql
from tests.compare import assert_same, duckdb_over

CASES = [
    (dialogue.dialogue_schema_profile, sql.SCHEMA_PROFILE),
    (dialogue.dialogue_null_by_signature, sql.NULL_BY_SIGNATURE),
    (dialogue.dialogue_null_correlation, sql.NULL_CORRELATION),
    (dialogue.dialogue_length_by_signature, sql.LENGTH_BY_SIGNATURE),
    (dialogue.dialogue_text_hygiene, sql.TEXT_HYGIENE),
    (dialogue.dialogue_bracket_census, sql.BRACKET_CENSUS),
    (dialogue.dialogue_clean_text, sql.CLEAN_TEXT),
    (dialogue.dialogue_clean_export, sql.CLEAN_EXPORT),
    (dialogue.dialogue_sentence_stats, sql.SENTENCE_STATS),
    (dialogue.dialogue_vocabulary_stats, sql.VOCABULARY_STATS),
    (dialogue.dialogue_zipf_ranks, sql.ZIPF_RANKS),
    (dialogue.dialogue_top_mix, sql.TOP_MIX),
    (dialogue.dialogue_speaker_vocabulary, sql.SPEAKER_VOCABULARY),
    (dialogue.dialogue_speaker_keywords, sql.SPEAKER_KEYWORDS),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder_name, job, query):
    from tests.conftest import data_root

    folder = os.path.join(data_root(), folder_name)
    assert_same(job(spark, folder), duckdb_over(folder), query)
