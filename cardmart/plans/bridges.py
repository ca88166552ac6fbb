"""Bridges: key pairs linking stores, customers, devices, products and transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.functions import on_or_after
from cardmart.plans.dimensions import product_id, sold_products


def bridge_device_transactions(transactions: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """(transaction_id, device_id) of transactions since the cutoff; the device need not exist."""
    return (transactions.where(on_or_after("happened_at", cutoff))
            .select(F.col("id").alias("transaction_id"), "device_id").distinct())


def bridge_product_transactions(transactions: DataFrame, devices: DataFrame,
                                cutoff: dt.date | None) -> DataFrame:
    """(transaction_id, product_id) for the products each transaction covers.

    Transactions are reduced to distinct (id, device, sku, name) before the
    device join; the join itself is planned by adaptive execution, which
    broadcasts a small device table and splits the partition of a hot device.
    """
    lines = (transactions.where(on_or_after("happened_at", cutoff))
             .select("id", "device_id", "product_sku", "product_name").distinct())
    return (lines.join(devices.select(F.col("id").alias("device_id"), "store_id"), "device_id")
            .select(F.col("id").alias("transaction_id"),
                    product_id("store_id", "product_sku", "product_name").alias("product_id"))
            .distinct())


def bridge_store_customers(stores: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """(store_id, customer_id) of stores registered since the cutoff."""
    return (stores.where(on_or_after("created_at", cutoff))
            .select(F.col("id").alias("store_id"), "customer_id").distinct())


def bridge_store_devices(devices: DataFrame) -> DataFrame:
    """(device_id, store_id) of every staged device, with no cutoff."""
    return devices.select(F.col("id").alias("device_id"), "store_id").distinct()


def bridge_store_products(transactions: DataFrame, devices: DataFrame,
                          cutoff: dt.date | None) -> DataFrame:
    """(product_id, store_id) of store-local products sold since the cutoff."""
    return (sold_products(transactions, devices, cutoff)
            .select(product_id("store_id", "product_sku", "product_name").alias("product_id"),
                    "store_id")
            .distinct())
