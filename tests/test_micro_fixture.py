"""Every layer and answer on the hand-worked fixture."""

from decimal import Decimal

import pytest

from cardmart.plans import marts, reports
from micro import micro_model


@pytest.fixture(scope="module")
def m(spark):
    model = micro_model(spark)
    model.use(fact_as_written=model.fact_as_written.cache(),
              fact_allocated=model.fact_allocated.cache())
    yield model
    model.fact_as_written.unpersist()
    model.fact_allocated.unpersist()


@pytest.mark.parametrize("layer,rows", [
    ("stage_devices", 4), ("stage_stores", 3), ("stage_transactions", 11),
    ("dim_devices", 4), ("dim_stores", 2), ("dim_customers", 1),
    ("dim_products", 4), ("dim_transactions", 9),
    ("bridge_store_devices", 4), ("bridge_store_customers", 2), ("bridge_store_products", 4),
    ("bridge_device_transactions", 9), ("bridge_product_transactions", 10),
    ("fact_as_written", 14), ("fact_allocated", 9),
])
def test_row_counts(m, layer, rows):
    assert m.layer(layer).count() == rows


def test_product_ids(m):
    ids = sorted(r.id for r in m.dim_products.collect())
    assert ids == ["1AGreen Tea", "1BCake", "2CSoup", "3DRoom"]


def test_customer_dates_from_first_store_after_cutoff(m):
    (row,) = m.dim_customers.collect()
    assert row.id == 100 and str(row.created_at) == "2022-10-01 09:00:00"


def _amounts(fact):
    out = {}
    for r in fact.collect():
        out.setdefault(r.transaction_id, set()).add(r.transaction_amount)
    return out


def test_fact_amounts_as_written(m):
    amounts = _amounts(m.fact_as_written)
    expected = {1: "0.05", 2: "0.10", 3: "0.15", 4: "0.20", 5: "0.25", 6: "0.25", 7: "0.25",
                8: "0.75"}
    for txn, value in expected.items():
        assert amounts[txn] == {Decimal(value)}


def test_fact_amounts_allocated(m):
    amounts = _amounts(m.fact_allocated)
    assert amounts[5] == {Decimal(25)}
    assert sum(r.transaction_amount for r in m.fact_allocated.collect()) == Decimal(300)


def _by_store(df, col):
    return {r.store_id: r[col] for r in df.collect()}


def test_store_marts(m):
    written = m.store_performance
    documented = m.store_performance_allocated
    assert _by_store(written, "nr_accepted_transactions") == {1: 5, 2: 1}
    assert _by_store(documented, "nr_accepted_transactions") == {1: 5, 2: 1}
    assert _by_store(written, "total_accepted_transactions_amount") == {
        1: Decimal("1.70"), 2: Decimal("0.75")}
    assert _by_store(documented, "total_accepted_transactions_amount") == {
        1: Decimal("170.00"), 2: Decimal("75.00")}
    assert _by_store(written, "minutes_to_fifth_accepted_transaction") == {1: 5, 2: None}
    assert _by_store(documented, "minutes_to_fifth_accepted_transaction") == {1: 30, 2: None}


def test_segment_average(m):
    (row,) = reports.avg_amount_by_segment(m.store_performance).collect()
    assert (row.store_typology, row.store_country) == ("Cafe", "PT")
    assert row.avg_amount == pytest.approx(1.225)
    (row,) = reports.avg_amount_by_segment(m.store_performance_allocated).collect()
    assert row.avg_amount == pytest.approx(122.5)


def test_device_percentages(m):
    written = {r.device_type: r.perc_transactions
               for r in reports.device_type_percentage(m.device_performance).collect()}
    assert written["1"] == pytest.approx(71.74) and written["2"] == pytest.approx(50.0)
    documented = {r.device_type: r.perc_transactions for r in m.device_type_share.collect()}
    assert documented == {"1": pytest.approx(83.33), "2": pytest.approx(16.67)}


def test_top_products(m):
    written = [(r.product_name, r.transactions)
               for r in reports.top_products(m.fact_as_written).collect()]
    assert written == [("Cake", 5), ("Green Tea", 5), ("Soup", 1)]
    documented = [(r.product_name, r.transactions)
                  for r in reports.top_products(m.fact_allocated).collect()]
    assert documented == [("Green Tea", 4), ("Cake", 2), ("Soup", 1)]


def test_top_stores_rank_nulls_last(m):
    rows = reports.top_stores(m.store_performance_allocated).collect()
    assert [r.store_id for r in rows] == [1, 2]


def test_minutes_to_nth_counts_every_store(m):
    rows = {r.store_id: r.minutes for r in marts.minutes_to_nth_accepted(m.fact_allocated, 2)
            .collect()}
    assert rows == {1: 1, 2: None}
