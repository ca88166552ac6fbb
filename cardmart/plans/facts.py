"""Transaction facts.

Both facts join the same store side: each transaction with its device, the
device's store, and the store's merchant.  They differ in how products attach:

* ``fact_as_written`` pairs every transaction of a store with every product
  sold at that store, and divides the amount by the product's total over
  those pairs, reproducing the original SQL model;
* ``fact_allocated`` attaches only the products a transaction covers and
  splits its amount equally among them, as the model was meant to work.

Neither uses a window partitioned by store or product: such partitions put a
busy store's rows in one task.  Totals are grouped sums joined back instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions import round_half_up
from cardmart.operators.skew import SALT, fanout_join
from cardmart.plans.dimensions import loaded_at
from cardmart.schemas import FACT_COLUMNS


def store_side(dim_stores: DataFrame, bridge_store_customers: DataFrame,
               dim_customers: DataFrame, bridge_store_devices: DataFrame,
               dim_devices: DataFrame, bridge_device_transactions: DataFrame,
               dim_transactions: DataFrame) -> DataFrame:
    """Transactions joined to device, store and merchant (inner joins throughout).

    The device context (device, store, merchant) is assembled first.  Only the narrow pairs of
    transaction and device are dealt out by device to meet it; the transactions themselves move once,
    by their id, and the result lies by transaction.
    """
    stores = dim_stores.select(
        F.col("id").alias("store_id"), F.col("name").alias("store_name"),
        F.col("address").alias("store_address"), F.col("city").alias("store_city"),
        F.col("country").alias("store_country"), F.col("typology").alias("store_typology"),
        F.col("created_at").alias("store_created_at"))
    device_context = (
        bridge_store_devices
        .join(dim_devices.select(F.col("id").alias("device_id"),
                                 F.col("type").alias("device_type")), "device_id")
        .join(stores, "store_id")
        .join(bridge_store_customers, "store_id")
        .join(dim_customers.select(F.col("id").alias("customer_id")), "customer_id"))
    transactions = dim_transactions.select(
        F.col("id").alias("transaction_id"),
        F.col("category_name").alias("transaction_category_name"),
        F.col("amount").alias("source_amount"),
        F.col("status").alias("transaction_last_status"),
        F.col("card_number").alias("transaction_card_number"),
        F.col("cvv").alias("transaction_cvv"),
        F.col("created_at").alias("transaction_created_at"),
        F.col("happened_at").alias("transaction_happened_at"))
    return (bridge_device_transactions.join(device_context, "device_id")
            .join(transactions, "transaction_id"))


def product_side(bridge_store_products: DataFrame, dim_products: DataFrame) -> DataFrame:
    """(product_id, store_id, product_sku, product_name) for each product of a store."""
    return bridge_store_products.join(
        dim_products.select(F.col("id").alias("product_id"), "product_sku", "product_name"),
        "product_id")


def flag_amount_variants(stores_side: DataFrame) -> DataFrame:
    """Mark store-side rows that another row equals in every column but the amount.

    Store-side rows are distinct (every input is), and the fact keeps all of
    their columns except that the amount becomes a rounded share; two rows
    can therefore only coincide in the fact when they differ in amount alone
    and their shares round alike.  Only the rows flagged here need the
    fact's DISTINCT.  They are found before the fan-out by a hash of these columns, in
    one shuffle; rows that merely share the hash are flagged too, which does no harm.
    """
    others = F.xxhash64(*[c for c in stores_side.columns if c != "source_amount"])
    alike = Window.partitionBy("transaction_id", others)
    return stores_side.withColumn("_variant", F.count("*").over(alike) > 1)


def _fact_columns(amount: Column, run_ts: dt.datetime, keep_source_amount: bool) -> list:
    cols = [c if c != "transaction_amount" else amount.alias("transaction_amount")
            for c in FACT_COLUMNS if c != "loaded_at"]
    return [*cols, loaded_at(run_ts)] + (["source_amount"] if keep_source_amount else [])


def _finish(joined: DataFrame, amount: Column, run_ts: dt.datetime, keep_source_amount: bool) -> DataFrame:
    """Select the fact columns; rows of flagged transactions are deduplicated,
    all others are distinct already."""
    cols = _fact_columns(amount, run_ts, keep_source_amount)
    plain = joined.where(~F.col("_variant")).select(*cols)
    variants = joined.where(F.col("_variant")).select(*cols).distinct()
    return plain.unionByName(variants)


def store_totals(stores_side: DataFrame) -> DataFrame:
    """(store_id, store_total): the summed amounts of each store's transactions."""
    return stores_side.groupBy("store_id").agg(F.sum("source_amount").alias("store_total"))


def with_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """The product side with ``product_total``, the sum of amounts over all rows that pair one of a
    product's stores' transactions with it.

    The pairs aren't needed for that: a store's transactions have one sum (``store_totals``), which
    counts once for each of its product rows."""
    product_total = (products.select("product_id", "store_id").join(totals, "store_id")
                     .groupBy("product_id").agg(F.sum("store_total").alias("product_total")))
    return products.join(product_total, "product_id")


def _share_of_total() -> Column:
    share = F.when(F.col("product_total") != 0, F.col("source_amount") / F.col("product_total"))
    return round_half_up(share, 6, "decimal(38,6)")


def fact_as_written(stores_side: DataFrame, products: DataFrame, run_ts: dt.datetime,
                    keep_source_amount: bool = False) -> DataFrame:
    """Every transaction of a store paired with every product of that store.

    ``products`` has totals (``with_totals``).  ``transaction_amount`` is the amount divided by the
    product's total, rounded half away from zero to six places, NULL when that total is zero.  The
    pairing is a salted join, since a busy store's transactions times its products would otherwise be
    produced by one task.
    """
    joined = fanout_join(flag_amount_variants(stores_side), products, "store_id", ["transaction_id", "device_id"])
    return _finish(joined, _share_of_total(), run_ts, keep_source_amount)


def sharing_keys(stores_side: DataFrame) -> DataFrame:
    """Store-side rows whose keys another row has too."""
    alike = Window.partitionBy("transaction_id", "store_id", "customer_id", "device_id")
    return stores_side.withColumn("_n", F.count("*").over(alike)).where(F.col("_n") > 1).drop("_n")


def repeated_products(products: DataFrame) -> DataFrame:
    """(store_id, product_id) that several rows of the product side have."""
    return (products.groupBy("store_id", "product_id").agg(F.count("*").alias("_n"))
            .where(F.col("_n") > 1).drop("_n"))


def repeatable_as_written(stores_side: DataFrame, sharing: DataFrame, products: DataFrame,
                          run_ts: dt.datetime) -> DataFrame:
    """The as-written fact's rows whose five keys another row can have too.

    A fact row pairs a store-side row with a product, so its keys repeat only where those of one of the
    two do.  Nearly all are unique, and the pairs of these are never made.  ``sharing`` has the store-side
    rows that repeat (``sharing_keys``)."""
    repeated = repeated_products(products)
    others = (stores_side.join(repeated, "store_id", "left_semi")
              .join(sharing, ["transaction_id", "store_id", "customer_id", "device_id"], "left_anti"))
    return fact_as_written(sharing, products, run_ts).unionByName(
        fact_as_written(others, products.join(repeated, ["store_id", "product_id"], "left_semi"), run_ts))


def repeatable_allocated(stores_side: DataFrame, sharing: DataFrame, products: DataFrame,
                         bridge_product_transactions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The allocated fact's rows of transactions in which keys can repeat, for the same reasons."""
    covering = bridge_product_transactions.join(repeated_products(products), "product_id", "left_semi")
    suspects = sharing.select("transaction_id").union(covering.select("transaction_id"))
    return fact_allocated(stores_side.join(suspects, "transaction_id", "left_semi"), products,
                          bridge_product_transactions, run_ts)


def first_fact_rows(stores_side: DataFrame, products: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The as-written fact's rows at each store's earliest transaction time.  There are few, so they are
    paired with the store's products directly."""
    time = "transaction_happened_at"
    earliest = stores_side.groupBy("store_id").agg(F.min(time).alias(time))
    first = stores_side.join(earliest, ["store_id", time], "left_semi")
    return first.join(products, "store_id").select(*_fact_columns(_share_of_total(), run_ts, False)).distinct()


def fact_by_total(stores_side: DataFrame, products: DataFrame) -> DataFrame:
    """The as-written fact without writing out its pairs.

    Products of a store with equal totals get equal rows, and nearly all of them have the same
    total.  So one row stands for all of them: it has the fact's columns without those of the
    product, ``product_total``, and ``products``, the number of fact rows it stands for.

    Repeated rows are removed where the join leaves them.  It is salted, as a busy store's rows would
    otherwise all lie in one task; equal rows have the same transaction and device, so also the same salt."""
    groups = products.groupBy("store_id", "product_total").agg(F.count("*").alias("products"))
    joined = fanout_join(stores_side, groups, "store_id", ["transaction_id", "device_id"], keep_salt=True)
    return joined.withColumn("transaction_amount", _share_of_total()).drop("source_amount").distinct().drop(SALT)


def fact_allocated(stores_side: DataFrame, products: DataFrame,
                   bridge_product_transactions: DataFrame, run_ts: dt.datetime,
                   keep_source_amount: bool = False) -> DataFrame:
    """One row per product a transaction covers, its amount split equally.

    A row needs the (transaction, product) bridge pair as well as the
    product's pair with the row's store and its dimension row.  The share is
    the amount divided by the number of distinct products among the joined
    rows of the transaction, rounded half away from zero to six places.
    """
    covering = (bridge_product_transactions.join(products, "product_id")
                .withColumnsRenamed({"transaction_id": "_transaction", "store_id": "_store"}))
    # The store is compared as a range: with a second equality Spark would deal the rows out by both
    # columns, and once more by transaction for what follows.
    joined = stores_side.join(covering, (F.col("transaction_id") == F.col("_transaction"))
                              & F.col("store_id").between(F.col("_store"), F.col("_store")))
    covered = F.size(F.collect_set("product_id").over(Window.partitionBy("transaction_id")))
    amount = round_half_up(F.col("source_amount") / covered, 6, "decimal(38,6)")
    # Rows already lie together by transaction, so removing repeated ones moves nothing.
    return joined.select(*_fact_columns(amount, run_ts, keep_source_amount)).distinct()
