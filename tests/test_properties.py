"""Property checks with generated inputs: episodes cover exactly the flagged days, and results do
not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curatio.operators import timeseries
from curatio.plans.lexicon import edit_neighbours_of

DAY0 = dt.date(2020, 1, 1)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    days=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 60)), min_size=0, max_size=40),
    parts=st.integers(1, 5),
)
def test_episodes_cover_flagged_days_exactly(spark, days, parts):
    rows = [(site, DAY0 + dt.timedelta(days=d)) for site, d in days]
    df = spark.createDataFrame(rows, "site string, day date").repartition(parts)
    runs = timeseries.consecutive_runs(df, ["site"], "day").collect()
    covered = set()
    for r in runs:
        span = {(r["site"], r["start_date"] + dt.timedelta(days=i)) for i in range(r["days"])}
        assert not (span & covered)
        covered |= span
    assert covered == set(rows)
    # Maximal: no two runs of a site touch.
    ends = {(r["site"], r["end_date"] + dt.timedelta(days=1)) for r in runs}
    starts = {(r["site"], r["start_date"]) for r in runs}
    assert not (ends & starts)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    words=st.lists(st.text(alphabet="abcé-", min_size=1, max_size=5), min_size=1, max_size=25),
    parts=st.integers(1, 4),
)
def test_edit_neighbours_do_not_depend_on_partitioning(spark, words, parts):
    df = spark.createDataFrame([(w,) for w in words], "word string")
    one = {r["word"]: r["neighbours"] for r in edit_neighbours_of(df.coalesce(1)).collect()}
    many = {r["word"]: r["neighbours"] for r in edit_neighbours_of(df.repartition(parts)).collect()}
    assert one == many
    distinct = set(words)

    def close(a, b):
        if a == b:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long_ = sorted((a, b), key=len)
        return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))

    assert one == {w: sum(close(w, o) for o in distinct) for w in distinct}
