"""Changelog reductions against a plain dictionary replay of random logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyledger.operators import tables
from keyledger.sources.logs import RECORD_SCHEMA

T0 = dt.datetime(2026, 2, 2)

record = st.tuples(
    st.sampled_from(["7", " 7", "07", "8", None]),
    st.sampled_from(["Ann", "ann", "", None, "Ann "]),
    st.integers(0, 100),
)


def build(rows):
    """Records in list order as seqs; a few rows repeated as copies."""
    recs = [(k, v, T0 + dt.timedelta(seconds=t), 0, i) for i, (k, v, t) in enumerate(rows)]
    return recs + recs[:3]


def replay_as_of(recs, moment):
    table, eff = {}, {}
    for k, v, ts, _p, _s in sorted(set(recs), key=lambda r: r[4]):
        if k is None:
            continue
        eff[k] = max(eff.get(k, ts), ts)
        if eff[k] <= moment:
            table[k] = v
    return {(k, v) for k, v in table.items() if v is not None}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, max_size=25), cut=st.integers(0, 110))
def test_latest_as_of_and_history_agree_with_replay(spark, rows, cut):
    recs = build(rows)
    log = spark.createDataFrame(recs, RECORD_SCHEMA).repartition(3)
    end = T0 + dt.timedelta(days=1)
    assert {tuple(r) for r in tables.latest(log).collect()} == replay_as_of(recs, end)
    moment = T0 + dt.timedelta(seconds=cut)
    assert {tuple(r) for r in tables.as_of(log, moment).collect()} == replay_as_of(recs, moment)
    live = {
        (r.key, r.value) for r in tables.history(log).collect()
        if r.valid_from <= moment and (r.valid_to is None or r.valid_to > moment)
    }
    assert live == replay_as_of(recs, moment)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(record, min_size=5, max_size=30), cut=st.integers(0, 110))
def test_as_of_and_changes_with_hot_keys_split(spark, rows, cut):
    recs = build(rows)
    log = spark.createDataFrame(recs, RECORD_SCHEMA).repartition(3)
    moment = T0 + dt.timedelta(seconds=cut)
    later = T0 + dt.timedelta(seconds=cut + 20)
    spark.conf.set("keyledger.rowsPerKeyTask", "3")
    try:
        got = {tuple(r) for r in tables.as_of(log, moment).collect()}
        changed = {(r.key, r.old_value, r.new_value) for r in tables.changes_between(log, moment, later).collect()}
    finally:
        spark.conf.unset("keyledger.rowsPerKeyTask")
    assert got == replay_as_of(recs, moment)
    a, b = dict(replay_as_of(recs, moment)), dict(replay_as_of(recs, later))
    want = {(k, a.get(k), b.get(k)) for k in set(a) | set(b) if a.get(k) != b.get(k)}
    assert changed == want
