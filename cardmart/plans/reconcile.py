"""Reconciliations: where raw transactions get lost, and which reported money changed later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.config import AMOUNT_SENTINEL
from cardmart.functions import is_accepted, month_start, on_or_after

#: Why a transaction is missing from the fact, by how many steps its best row takes:
#: staged, since the cutoff, known device, known store, store registered since the cutoff.
LOST_REASONS = ["incomplete", "before_cutoff", "unknown_device", "unknown_store", "store_before_cutoff"]


def lost_transactions(raw_transactions: DataFrame, transactions: DataFrame, devices: DataFrame,
                      stores: DataFrame, fact: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """(id, reason, accepted) of every raw transaction id that the fact lacks.

    ``transactions``, ``devices`` and ``stores`` are the staged tables.  The ids that
    the fact holds leave first, so only lost rows meet the device table.
    """
    lost = (raw_transactions.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.coalesce(F.max(is_accepted("status")), F.lit(False)).alias("accepted"))
            .join(fact.select(F.col("transaction_id").alias("id")).distinct(), "id", "left_anti"))
    store_steps = stores.groupBy(F.col("id").alias("store_id")).agg(
        F.max(F.when(on_or_after("created_at", cutoff), 5).otherwise(4)).alias("steps"))
    device_steps = (devices.join(store_steps, "store_id", "left").groupBy(F.col("id").alias("device_id"))
                    .agg(F.max(F.coalesce("steps", F.lit(3))).alias("steps")))
    rows = (transactions.select("id", "device_id", on_or_after("happened_at", cutoff).alias("recent")).distinct()
            .join(lost.select("id"), "id", "left_semi").join(device_steps, "device_id", "left"))
    reached = rows.groupBy("id").agg(
        F.max(F.when(F.col("recent"), F.coalesce("steps", F.lit(2))).otherwise(1)).alias("steps"))
    reasons = F.array(*map(F.lit, LOST_REASONS))
    return (lost.join(reached, "id", "left")
            .select("id", F.get(reasons, F.coalesce("steps", F.lit(0))).alias("reason"), "accepted"))


def restated_store_revenue(before: DataFrame, after: DataFrame, transaction_devices: DataFrame,
                           store_devices: DataFrame) -> DataFrame:
    """Per store and month, accepted transactions and money as first reported and as they
    stand after a later export, where the two differ.

    ``before`` and ``after`` are states of the transaction dimension; transactions new
    in ``after`` restate nothing.  Both are reduced to one row per transaction and month
    before they meet the stores.
    """
    def accepted(side: DataFrame, is_before: bool) -> DataFrame:
        return side.where(is_accepted("status")).select(
            "id", month_start("happened_at").alias("month"), "amount",
            F.lit(is_before).alias("_before"), F.lit(not is_before).alias("_after"))

    known = after.join(before.select("id").distinct(), "id", "left_semi")
    sides = ["before", "after"]
    amounts = (accepted(before, True).union(accepted(known, False)).groupBy("id", "month", "amount")
               .agg(*[F.max(f"_{s}").alias(f"_{s}") for s in sides]))
    money = F.when(F.col("amount") != AMOUNT_SENTINEL, F.col("amount"))
    sales = amounts.groupBy("id", "month").agg(
        *[F.max(F.col(f"_{s}").cast("long")).alias(f"transactions_{s}") for s in sides],
        *[F.sum(F.when(F.col(f"_{s}"), money)).alias(f"amount_{s}") for s in sides])
    stores = (transaction_devices.distinct().join(store_devices, "device_id")
              .select(F.col("transaction_id").alias("id"), "store_id").distinct())
    totals = [f"{what}_{s}" for what in ("transactions", "amount") for s in sides]
    return (sales.join(stores, "id").groupBy("store_id", "month")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,0)" if c.startswith("amount") else "long")
                   .alias(c) for c in totals])
            .where("transactions_before <> transactions_after OR amount_before <> amount_after"))
