"""Keyed merges and row history over several runs."""

import datetime as dt

import pytest

from cardmart.operators.history import current_versions, snapshot, status_transitions
from cardmart.operators.merge import DuplicateKeyError, merge_upsert

T1, T2, T3 = (dt.datetime(2023, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_replaces_inserts_and_replays(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "id long, v string")
    once = merge_upsert(target, batch, ["id"])
    assert rows(once, "id", "v") == [(1, "a"), (2, "c"), (3, "d")]
    twice = merge_upsert(once, batch, ["id"])
    assert rows(twice, "id", "v") == rows(once, "id", "v")


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "a")], "id long, v string")
    batch = spark.createDataFrame([(None, "b")], "id long, v string")
    assert rows(merge_upsert(target, batch, ["id"]), "v") == [("a",), ("b",)]


def test_duplicate_batch_keys_can_be_rejected(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    batch = spark.createDataFrame([(1, "b"), (1, "c")], "id long, v string")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, batch, ["id"], unique_batch_keys=True)


def test_two_column_key_keeps_both_pairs(spark):
    target = spark.createDataFrame([(1, 100)], "store_id long, customer_id long")
    batch = spark.createDataFrame([(1, 200)], "store_id long, customer_id long")
    merged = merge_upsert(target, batch, ["store_id", "customer_id"])
    assert rows(merged, "store_id", "customer_id") == [(1, 100), (1, 200)]


def test_new_columns_are_added(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    batch = spark.createDataFrame([(2, "b", "x")], "id long, v string, extra string")
    merged = merge_upsert(target, batch, ["id"])
    assert merged.columns == ["id", "v", "extra"]
    assert rows(merged, "id", "v", "extra") == [(1, "a", None), (2, "b", "x")]


def test_history_over_three_runs(spark):
    schema = "id long, status string"
    h1 = snapshot(None, spark.createDataFrame([(1, "pending"), (2, "accepted"), (3, None)],
                                              schema), T1)
    assert h1.count() == 3
    run2 = spark.createDataFrame([(1, "accepted"), (3, None), (4, "accepted")], schema)
    h2 = snapshot(h1, run2, T2).cache()
    assert h2.count() == 5 and current_versions(h2).count() == 3
    closed = rows(h2.where("valid_to is not null"), "id", "status")
    assert closed == [(1, "pending"), (2, "accepted")]
    assert rows(status_transitions(h2, T2), "from_status", "to_status", "ids") == [
        ("pending", "accepted", 1)]
    run3 = run2.unionByName(spark.createDataFrame([(2, "accepted")], schema))
    h3 = snapshot(h2, run3, T3)
    assert h3.count() == 6 and current_versions(h3).count() == 4
    assert rows(snapshot(h2, run2, T2), "id", "status") == rows(h2, "id", "status")


def test_reloaded_rows_are_new_versions_when_compared(spark):
    a = spark.createDataFrame([(1, T1)], "id long, loaded_at timestamp")
    b = spark.createDataFrame([(1, T2)], "id long, loaded_at timestamp")
    assert snapshot(snapshot(None, a, T1), b, T2).count() == 2
    assert snapshot(snapshot(None, a, T1), b, T2, compare_cols=["id"]).count() == 1


def test_history_reads_its_source_once(spark):
    """Source rows repeat, and two of them share the compared column."""
    saved = snapshot(None, spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"), T1)
    source = spark.range(2, 4).selectExpr("id", "explode(array('b', 'b', 'c')) AS v")
    h = snapshot(saved, source, T2)
    assert h._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert rows(h.where("valid_to IS NULL"), "id", "v") == [(2, "b"), (2, "c"), (3, "b"), (3, "c")]
    assert rows(h.where("valid_to IS NOT NULL"), "id", "v") == [(1, "a")]
    by_id = snapshot(saved, source, T2, compare_cols=["id"])
    assert rows(by_id.where("valid_to IS NULL"), "id", "v") == [(2, "b"), (3, "b"), (3, "c")]
