"""The business questions asked of the marts and facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions import is_accepted



def top_stores(store_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the largest accepted total; NULL totals rank last,
    ties by store id."""
    amounts = store_mart.groupBy("store_id").agg(
        F.sum("total_accepted_transactions_amount").alias("amount"))
    return amounts.orderBy(F.desc_nulls_last("amount"), F.asc("store_id")).limit(k)


def avg_amount_by_segment(store_mart: DataFrame) -> DataFrame:
    """Mean store total per (typology, country): a mean of store totals."""
    return store_mart.groupBy("store_typology", "store_country").agg(
        F.avg(F.col("total_accepted_transactions_amount").cast("double")).alias("avg_amount"))


def avg_minutes_to_fifth(store_mart: DataFrame) -> DataFrame:
    """Mean minutes to the fifth accepted transaction over all stores."""
    return store_mart.agg(F.avg(F.col("minutes_to_fifth_accepted_transaction").cast("double"))
                          .alias("avg_minutes_to_fifth_accepted_transaction"))


def device_type_percentage(device_mart: DataFrame) -> DataFrame:
    """Percentage of transactions per device type, from the device mart."""
    return device_mart.groupBy("device_type").agg(
        F.sum("ratio_transactions").alias("perc_transactions"))


def top_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k product names on the most accepted fact rows, ties by name."""
    counts = fact.where(is_accepted()).groupBy("product_name").agg(
        F.count("transaction_id").alias("transactions"))
    return counts.orderBy(F.desc("transactions"), F.asc("product_name")).limit(k)


def top_products_by_total(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """``top_products`` of the as-written fact, from ``fact_by_total`` and the product side with totals:
    a product has as many rows as its store has for the product's total."""
    rows = (fact.where(is_accepted()).groupBy("store_id", "product_total")
            .agg(F.count("transaction_id").alias("transactions")))
    counts = (products.join(rows, ["store_id", "product_total"]).groupBy("product_name")
              .agg(F.sum("transactions").alias("transactions")))
    return counts.orderBy(F.desc("transactions"), F.asc("product_name")).limit(k)
