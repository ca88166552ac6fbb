"""Large tables are moved no more often than their results need."""

import pytest
from micro import micro_model

from cardmart.plans import facts
from cardmart.sources.ledger import Ledger
from cardmart.sources.tables import FileSystem, stored


@pytest.fixture
def no_broadcasts(spark):
    """Plans as for tables too large to be broadcast."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line]


def test_allocated_fact_moves_transactions_once(spark, no_broadcasts):
    m = micro_model(spark)
    side, products, covered = map(stored, (m.store_side, m.product_side, m.bridge_product_transactions))
    moved = _shuffles(facts.fact_allocated(side, products, covered, m.run_ts))
    assert len(moved) == 4 and not any("hashpartitioning(store_id" in line for line in moved)


def test_transactions_are_staged_in_order_by_one_shuffle(spark):
    m = micro_model(spark)
    ordered = m.transactions_in_order()
    assert len(_shuffles(ordered)) == 1
    ids = [r.id for r in ordered.collect()]
    assert ids == sorted(ids)
    assert ordered.exceptAll(m.stage_transactions).count() == m.stage_transactions.exceptAll(ordered).count() == 0


def test_a_run_writes_rows_where_they_are(spark, tmp_path):
    run = Ledger(spark, str(tmp_path), parts=1).begin("1")
    run.replace("t", spark.range(90).repartition(3), ["id"])
    folder = run._after.state["tables"]["t"]["added"][0]
    assert len(FileSystem(spark, folder).list_files(folder)) == 3
    assert run.rows("t").count() == 90
