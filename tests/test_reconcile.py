"""Lost transactions of the hand-worked fixture."""

from cardmart.plans import reconcile
from micro import CUTOFF, micro_model


def test_each_transaction_is_in_the_fact_or_listed_once(spark):
    m = micro_model(spark)
    fact = m.fact_allocated
    rows = reconcile.lost_transactions(m.raw_transactions, m.stage_transactions, m.stage_devices,
                                       m.stage_stores, fact, CUTOFF).collect()
    assert {(r.id, r.reason, r.accepted) for r in rows} == {
        (9, "store_before_cutoff", True), (10, "before_cutoff", True), (11, "incomplete", True)}
    assert sorted([r.id for r in rows] + [r[0] for r in fact.select("transaction_id").distinct().collect()]) \
        == list(range(1, 12))
