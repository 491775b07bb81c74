"""Every job runs on tables with no rows (profiles still list their columns and rules)."""

from __future__ import annotations

import glob
import inspect
import os

import pytest

from curatio.plans import dialogue, gauge, gauge_forecast, lexicon, loans, word_models
from curatio.streaming import gauge_stream, gauge_watch

PREFIXES = ("gauge_", "loans_", "loan_", "dialogue_", "lexicon_")


def jobs():
    found = []
    for module in (gauge, gauge_forecast, loans, dialogue, lexicon, word_models, gauge_stream, gauge_watch):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or not name.startswith(PREFIXES):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found.append((name, fn))
    return found


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    from tests.conftest import data_root

    folder = str(tmp_path_factory.mktemp("empty"))
    for path in glob.glob(os.path.join(data_root(), "sf0.001", "*.parquet")):
        spark.read.parquet(path).limit(0).write.parquet(os.path.join(folder, os.path.basename(path)))
    return folder


@pytest.mark.parametrize("name,job", jobs(), ids=[n for n, _ in jobs()])
def test_job_runs_on_empty_tables(spark, empty_folder, name, job):
    df = job(spark, empty_folder)
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)
