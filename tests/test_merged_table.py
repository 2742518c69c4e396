"""Batches merged into a table by key: what is rewritten, and what stops and replays do."""

import pytest

from breadcast.streaming import merged_table
from breadcast.streaming.merged_table import MergedTable


def rows(df):
    return {r["k"]: r["n"] for r in df.collect()}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = MergedTable(str(tmp_path), ["k"], buckets=8)
    batch = lambda *pairs: spark.createDataFrame(pairs, "k int, n long")
    table.write_batch(batch(*[(k, 1) for k in range(40)]), 0)
    before = table.manifest(spark)[1]
    table.write_batch(batch((3, 10), (3, 5), (99, 7)), 1)
    after = table.manifest(spark)[1]
    assert len(before) == 8 and 1 <= sum(before[b] != after[b] for b in before) <= 2
    assert rows(table.current(spark)) == {k: 1 for k in range(40)} | {3: 16, 99: 7}
    table.write_batch(batch((3, 10), (3, 5), (99, 7)), 1)  # the same batch, replayed after a restart
    assert rows(table.current(spark))[3] == 16


def test_a_stop_before_the_manifest_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    table = MergedTable(str(tmp_path), ["k"], buckets=4)
    batch = spark.createDataFrame([(1, 2), (2, 3)], "k int, n long")
    table.write_batch(batch, 0)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(table, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.write_batch(batch, 1)
    assert rows(table.current(spark)) == {1: 2, 2: 3}
    table.write_batch(batch, 1)
    assert rows(table.current(spark)) == {1: 4, 2: 6}


def test_a_merge_shuffles_the_table_once(spark, tmp_path, monkeypatch):
    plans, merge = [], merged_table.merge_totals

    def noted(totals, key):
        merged = merge(totals, key)
        plans.append(merged._jdf.queryExecution().executedPlan().toString())
        return merged

    monkeypatch.setattr(merged_table, "merge_totals", noted)
    table = MergedTable(str(tmp_path), ["k"], buckets=4)
    table.write_batch(spark.createDataFrame([(k, 1) for k in range(40)], "k int, n long"), 0)
    assert plans[0].count("Exchange hashpartitioning(bucket") == 1 and "hashpartitioning(bucket#" in plans[0]
    assert ", k#" not in plans[0].split("Exchange hashpartitioning(")[1].split(")")[0]
    assert len(list(tmp_path.glob("data/*/bucket=*/part-*"))) == 4


def test_an_empty_table_has_no_rows_to_give(spark, tmp_path):
    with pytest.raises(ValueError):
        MergedTable(str(tmp_path), ["k"]).current(spark)
