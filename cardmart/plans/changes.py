"""Carrying a later export through the model by what it changes.

The allocated fact computes each transaction's rows from that transaction alone, and the store
mart each store from its own fact rows.  So a batch of exports is followed layer by layer:
transactions it touches, fact rows these gain and lose, stores whose mart rows change.  Everything
else stays as saved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.operators.merge import merge_upsert
from cardmart.plans import marts
from cardmart.plans.model import Model
from cardmart.sources.ledger import Ledger, Run
from cardmart.sources.tables import stored

#: What makes a fact row another row; the load time doesn't.
CHANGE_COLUMNS = ["transaction_id", "store_id", "customer_id", "device_id", "product_id",
                  "transaction_last_status", "transaction_amount"]

#: Layers that hold what they give over the first export and what they give over the later one.
_GROWING = ["dim_products", "bridge_device_transactions", "bridge_product_transactions", "bridge_store_products"]


def merged_model(base: Model, batch: Model) -> Model:
    """The model of ``base`` with the transactions of a later export merged into it."""
    layers = {name: base.layer(name).union(batch.layer(name)).distinct() for name in _GROWING}
    layers["dim_transactions"] = merge_upsert(base.dim_transactions, batch.dim_transactions, ["id"])
    return Model(base.raw_stores, base.raw_devices, base.raw_transactions, base.cutoff, batch.run_ts, base.salt).use(
        **layers, **{name: base.layer(name) for name in ("dim_stores", "dim_customers", "dim_devices",
                                                         "bridge_store_customers", "bridge_store_devices")})


def touched_transactions(base: Model, batch: Model) -> DataFrame:
    """(transaction_id) of transactions whose fact rows a batch can change: its own, and those with a
    product that it adds to a store or names differently."""
    own = [batch.dim_transactions.select(F.col("id").alias("transaction_id")),
           batch.bridge_device_transactions.select("transaction_id")]
    sold = batch.bridge_store_products.subtract(base.bridge_store_products).select("product_id")
    named = batch.dim_products.subtract(base.dim_products).select(F.col("id").alias("product_id"))
    theirs = base.bridge_product_transactions.join(sold.union(named).distinct(), "product_id").select("transaction_id")
    return reduce(DataFrame.union, [*own, theirs]).distinct()


def only(model: Model, transactions: DataFrame) -> Model:
    """The model with no other transactions than these."""
    def kept(name: str, key: str) -> DataFrame:
        return model.layer(name).join(transactions.withColumnRenamed("transaction_id", key), key, "left_semi")

    return model.use(dim_transactions=kept("dim_transactions", "id"),
                     **{name: kept(name, "transaction_id") for name in ("bridge_device_transactions",
                                                                        "bridge_product_transactions")})


def row_changes(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows that only one side has, NULL equal to NULL, as ``removed`` or ``added``."""
    before, after = before.select(*columns), after.select(*columns)
    return (before.subtract(after).withColumn("change", F.lit("removed"))
            .union(after.subtract(before).withColumn("change", F.lit("added"))))


def share_layers(base: Model) -> Model:
    """Compute once what the fact, the search for touched transactions and the merge all read."""
    for name in ("transactions_since", "bridge_product_transactions"):
        base.shared(name)
    return base


def save_first(run: Run, base: Model) -> None:
    """Save the fact and marts of a whole export."""
    share_layers(base)
    run.replace("fact", base.fact_allocated, ["transaction_id"])
    run.replace("store_mart", marts.store_performance_allocated(run.rows("fact"), base.run_ts), ["store_id"])
    run.publish("device_mart", marts.device_type_share(run.rows("fact")))


def apply_batch(ledger: Ledger, run: Run, base: Model, batch: Model) -> None:
    """Bring the saved fact and marts up to date with a later export, and publish the fact rows that
    this adds and removes as ``fact_changes``."""
    share_layers(base)
    touched = stored(touched_transactions(base, batch))
    before = ledger.rows("fact").join(touched, "transaction_id", "left_semi")
    after = stored(only(merged_model(base, batch), touched).fact_allocated)
    run.replace("fact", after, ["transaction_id"], gone=touched)
    run.publish("fact_changes", row_changes(before, after, CHANGE_COLUMNS))

    stores = stored(before.select("store_id").union(after.select("store_id")).distinct())
    rows = run.rows("fact").join(stores, "store_id", "left_semi")
    run.replace("store_mart", marts.store_performance_allocated(rows, batch.run_ts), ["store_id"], gone=stores)
    run.publish("device_mart", marts.device_type_share(run.rows("fact")))
