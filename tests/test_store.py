"""The committed-batch table store: retries, half-written attempts and merges."""

from __future__ import annotations

import tempfile

from keyledger.sources import store
from logs import records


def test_only_committed_attempts_are_read(spark):
    path = tempfile.mkdtemp(prefix="store-")
    base = records(spark, [(1, 0, "a", "Ann"), (2, 0, "b", "Bo")])
    assert store.write_table(spark, base, path, "base")
    assert not store.write_table(spark, base, path, "base")
    # An attempt that died before its commit: its rows exist but no marker names them.
    records(spark, [(9, 0, "a", None)]).select("key", "value", "seq").write.parquet(
        f"{path}/batch=slice/attempt-dead"
    )
    assert {tuple(r) for r in store.read_table_state(spark, path).collect()} == {("a", "Ann"), ("b", "Bo")}


def test_merge_writes_keys_with_newer_records_once(spark):
    path = tempfile.mkdtemp(prefix="store-")
    store.write_table(spark, records(spark, [(1, 0, "a", "Ann"), (2, 0, "b", "Bo"), (3, 0, "c", "Cy")]), path)
    slice_ = records(spark, [(4, 1, "a", "Ann"), (5, 1, "b", None), (6, 1, "d", "Di"), (7, 1, "e", None)])
    assert store.merge_changes(spark, path, slice_, "s1")
    assert not store.merge_changes(spark, path, slice_, "s1")
    changed = spark.read.parquet(f"{store.committed_batches(spark, path)[-1]}")
    assert {(r.key, r.value) for r in changed.collect()} == {("a", "Ann"), ("b", None), ("d", "Di"), ("e", None)}
    assert {tuple(r) for r in store.read_table_state(spark, path).collect()} == {("a", "Ann"), ("c", "Cy"), ("d", "Di")}


def test_compacted_store_reads_the_same_and_takes_new_batches(spark):
    path, new = tempfile.mkdtemp(prefix="store-"), tempfile.mkdtemp(prefix="store-") + "/compact"
    store.write_table(spark, records(spark, [(1, 0, "a", "Ann"), (2, 0, "b", "Bo")]), path)
    store.merge_changes(spark, path, records(spark, [(3, 1, "a", None), (4, 1, "c", "Cy")]), "s1")
    assert store.compact_into(spark, path, new)
    assert sorted(store.read_table_state(spark, new).collect()) == sorted(store.read_table_state(spark, path).collect())
    assert spark.read.parquet(store.committed_batches(spark, new)[0]).count() == 3  # one row per key, tombstones too
    store.merge_changes(spark, new, records(spark, [(5, 2, "a", "Ada")]), "s2")
    assert {tuple(r) for r in store.read_table_state(spark, new).collect()} == {("a", "Ada"), ("b", "Bo"), ("c", "Cy")}
