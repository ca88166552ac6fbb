"""Only rows whose keys can repeat are paired with products to check the grain of the facts."""

import datetime as dt
from decimal import Decimal


from cardmart.plans import checks
from cardmart.plans.model import Model

NOON = dt.datetime(2022, 11, 5, 12)


def test_grain_is_checked_without_the_pairs_of_unique_keys(spark):
    stores = spark.createDataFrame([(s, f"Shop {s}", "Main St", "Riga", "LV", "Bar", NOON, 70 + s) for s in (1, 12, 5)],
                                   "id long, name string, address string, city string, country string, "
                                   "typology string, created_at timestamp_ntz, customer_id long")
    devices = spark.createDataFrame([(100 + s, "3", s) for s in (1, 12, 5)], "id long, type string, store_id long")
    # Stores 1 and 12 have a product id in common: 1 + 23 + Tea and 12 + 3 + Tea.
    sales = [(1, 101, "23", "a"), (2, 101, "9", "a"), (3, 112, "3", "a"), (4, 105, "7", "a"), (4, 105, "7", "b"),
             (5, 105, "8", "a"), (5, 105, "7", "a"), *((n, 105, "7", "a") for n in range(6, 30))]
    transactions = spark.createDataFrame(
        [(t, d, "Tea", sku, category, Decimal(10), "accepted", 9, 9, NOON, NOON) for t, d, sku, category in sales],
        "id long, device_id long, product_name string, product_sku string, category_name string, "
        "amount decimal(38,0), status string, card_number long, cvv long, created_at timestamp_ntz, "
        "happened_at timestamp_ntz")
    model = Model(None, None, None).use(stage_stores=stores, stage_devices=devices, stage_transactions=transactions)
    whole = {"as_written": model.fact_as_written, "allocated": model.fact_allocated}
    narrow = model.repeatable_fact_rows()

    def found(rows):
        return sorted(map(tuple, checks.check_fact_grain(rows).collect()))

    assert found(narrow) == found(whole)
    assert {row[0] for row in found(narrow)} == {"as_written", "allocated"}
    for name in whole:
        assert narrow[name].count() < whole[name].count() / 2
