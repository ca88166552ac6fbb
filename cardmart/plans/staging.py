"""Staging: clean the raw exports into typed, deduplicated tables.

Rows missing a required column are dropped (see ``quarantine`` for keeping
them), gaps in descriptive columns are filled, labels are normalised and
sensitive values replaced by pseudonyms.  Each staged table holds distinct
rows only; an id can still repeat when its exported rows disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.functions import (clean_label, fill_sentinel, fill_unknown, pseudonym,
                                strip_identifier)
from cardmart.schemas import REQUIRED_COLUMNS


def _all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def stage_devices(raw: DataFrame) -> DataFrame:
    """Devices with an id and a store; the model code becomes text."""
    return (raw.where(_all_present(REQUIRED_COLUMNS["device"]))
            .select("id", fill_unknown("type").alias("type"), "store_id")
            .distinct())


def stage_stores(raw: DataFrame, salt: str = "") -> DataFrame:
    """Stores with an id, an owner and a registration time; address pseudonymised."""
    return (raw.where(_all_present(REQUIRED_COLUMNS["store"]))
            .select("id", "name",
                    pseudonym(fill_unknown("address"), salt).alias("address"),
                    fill_unknown("city").alias("city"),
                    fill_unknown("country").alias("country"),
                    "created_at",
                    fill_unknown("typology").alias("typology"),
                    "customer_id")
            .distinct())


def clean_transactions(raw: DataFrame, salt: str = "") -> DataFrame:
    """Row-by-row staging rules for transactions, without the deduplication."""
    return (raw.where(_all_present(REQUIRED_COLUMNS["transaction"]))
            .select("id", "device_id",
                    clean_label("product_name").alias("product_name"),
                    fill_unknown("product_sku").alias("product_sku"),
                    clean_label("category_name").alias("category_name"),
                    fill_sentinel("amount").alias("amount"),
                    "status",
                    pseudonym(fill_unknown(strip_identifier("card_number")), salt).alias("card_number"),
                    pseudonym(fill_sentinel("cvv"), salt).alias("cvv"),
                    "created_at",
                    F.coalesce("happened_at", "created_at").alias("happened_at")))


def stage_transactions(raw: DataFrame, salt: str = "", in_order: bool = False) -> DataFrame:
    """Distinct cleaned transaction rows (one per product of a transaction).

    Equal rows share an id, so dealing the raw rows out by id is the only shuffle: cleaning, the
    costly part, then runs on all tasks however few files there are, and repeats are removed in place.
    With ``in_order`` each task gets a range of ids and sorts its rows, for tables written in that order.
    """
    present = raw.where(_all_present(REQUIRED_COLUMNS["transaction"]))
    if in_order:
        return clean_transactions(present.repartitionByRange("id"), salt).distinct().sortWithinPartitions("id")
    return clean_transactions(present.repartition("id"), salt).distinct()


def raw_since(raw: DataFrame, table: str, cutoff) -> DataFrame:
    """Raw rows that can reach a dated model layer, filtered before staging.

    Staging leaves store ``created_at`` unchanged and sets a transaction's
    ``happened_at`` to ``created_at`` when missing, so these raw conditions
    equal the cutoff on the staged rows.  Written on raw columns, they drop
    rows outside the dates before any cleaning or shuffle.
    """
    from cardmart.functions import on_or_after
    if cutoff is None:
        return raw
    if table == "store":
        return raw.where(on_or_after("created_at", cutoff))
    return raw.where(on_or_after("happened_at", cutoff)
                     | (F.col("happened_at").isNull() & on_or_after("created_at", cutoff)))


def quarantine(raw: DataFrame, source: str) -> DataFrame:
    """Raw rows that staging drops, each with the names of its missing columns.

    ``missing`` lists the NULL required columns in table column order,
    joined by commas.
    """
    required = REQUIRED_COLUMNS[source]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (raw.where(~_all_present(required))
            .withColumn("source", F.lit(source))
            .withColumn("missing", missing))
