"""Dimensions: customers, devices, products, stores and transactions.

Dated dimensions keep rows on or after the cutoff date; ``cutoff=None``
keeps everything.  ``run_ts`` is stamped as ``loaded_at`` on every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions import on_or_after, product_key_text


def loaded_at(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp").alias("loaded_at")


def dim_customers(stores: DataFrame, cutoff: dt.date | None, run_ts: dt.datetime) -> DataFrame:
    """One row per merchant owning a store registered on or after the cutoff,
    dated by its earliest such store.  A plain grouped minimum, so a merchant
    with very many stores is pre-aggregated on every executor."""
    return (stores.where(on_or_after("created_at", cutoff))
            .groupBy(F.col("customer_id").alias("id"))
            .agg(F.min("created_at").alias("created_at"))
            .select("id", "created_at", loaded_at(run_ts)))


def dim_devices(devices: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Distinct (id, type) of staged devices; an id with two types has two rows."""
    return devices.select("id", "type").distinct().select("id", "type", loaded_at(run_ts))


def dim_stores(stores: DataFrame, cutoff: dt.date | None, run_ts: dt.datetime) -> DataFrame:
    """Distinct store rows registered on or after the cutoff."""
    return (stores.where(on_or_after("created_at", cutoff))
            .select("id", "name", "address", "city", "country", "typology", "created_at")
            .distinct()
            .select("*", loaded_at(run_ts)))


def dim_transactions(transactions: DataFrame, cutoff: dt.date | None,
                     run_ts: dt.datetime) -> DataFrame:
    """Distinct transaction rows that happened on or after the cutoff.

    Product columns are left out, so the rows of a multi-product transaction
    collapse into one unless they disagree on category, amount or status.
    """
    return (transactions.where(on_or_after("happened_at", cutoff))
            .select("id", "category_name", "amount", "status", "card_number", "cvv", "created_at", "happened_at")
            .distinct()
            .select("*", loaded_at(run_ts)))


def product_id(store_id, sku, name):
    """Store-local product key: the store id's digits, sku and name, unseparated.

    Different products can share a key (store 1 with sku '23' and store 12
    with sku '3'); ``product_key_collisions`` reports them.
    """
    return product_key_text(store_id, sku, name)


def sold_products(transactions: DataFrame, devices: DataFrame,
                  cutoff: dt.date | None) -> DataFrame:
    """Distinct (store_id, product_sku, product_name) sold since the cutoff.

    Transactions are first reduced to distinct (device, sku, name) on each
    executor, so a device taking a large share of all sales sends only its
    few products through the shuffle before the device join.
    """
    sold = (transactions.where(on_or_after("happened_at", cutoff))
            .select("device_id", "product_sku", "product_name").distinct())
    return (sold.join(devices.select(F.col("id").alias("device_id"), "store_id"), "device_id")
            .select("store_id", "product_sku", "product_name").distinct())


def dim_products(transactions: DataFrame, devices: DataFrame,
                 cutoff: dt.date | None) -> DataFrame:
    """Distinct (id, product_sku, product_name) of store-local products sold since the cutoff."""
    return (sold_products(transactions, devices, cutoff)
            .select(product_id("store_id", "product_sku", "product_name").alias("id"),
                    "product_sku", "product_name")
            .distinct())
