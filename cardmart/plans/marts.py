"""Marts over the facts: per store and per device type.

``store_performance`` and ``device_performance`` reproduce the original SQL
over ``fact_as_written``, quirks included.  ``minutes_to_nth_accepted``,
``store_performance_allocated`` and ``device_type_share`` compute what those
marts were meant to report, over ``fact_allocated``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.functions import is_accepted, minutes_between, round_half_up
from cardmart.operators.topn import first_n_per_group
from cardmart.plans.dimensions import loaded_at
from cardmart.schemas import FACT_COLUMNS, STORE_COLUMNS

TIME = "transaction_happened_at"


def _accepted(c: str):
    return F.when(is_accepted(), F.col(c))


def _as_written_minutes(fact: DataFrame, first_rows: DataFrame, lead: int = 5) -> DataFrame:
    """Per store, the original SQL's 'minutes to fifth accepted transaction'.

    The SQL orders all of a store's rows by time, and for each accepted row
    at the store's earliest time takes the time ``lead`` rows later.  Times
    rise with position, so the smallest answer comes from the first accepted
    row of that earliest instant, at position ``i``; the answer is the time
    at position ``i + lead``.  That needs only
      * the store's first ``lead + 1`` distinct times with their row counts
        (a grouped sum and a top-n, both bounded per store), and
      * ``first_rows``, the rows at the earliest instant, to find ``i`` in the full tie order
        (time, transaction_id, product_id, then the other columns ascending,
        NULLs first).
    """
    times = fact.groupBy("store_id", TIME).agg(F.sum("products").alias("rows"))
    firsts = first_n_per_group(times, ["store_id"], [TIME], lead + 1)
    firsts = firsts.withColumn(
        "end_pos", F.sum("rows").over(Window.partitionBy("store_id").orderBy("rn")
                                      .rowsBetween(Window.unboundedPreceding, 0)))
    earliest = firsts.where(F.col("rn") == 1).select("store_id", F.col(TIME).alias("t0"))

    tie_order = ["transaction_id", "product_id"] + [
        c for c in FACT_COLUMNS if c not in (TIME, "transaction_id", "product_id")]
    at_t0 = first_rows.select("store_id", is_accepted().alias("accepted"), F.struct(*tie_order).alias("k"))
    first_accepted = (at_t0.where("accepted").groupBy("store_id")
                      .agg(F.min("k").alias("first_k")))
    position = (at_t0.join(first_accepted, "store_id")
                .groupBy("store_id")
                .agg((F.count(F.when(F.col("k") < F.col("first_k"), 1)) + 1 + lead)
                     .alias("target")))
    reached = (firsts.join(position, "store_id")
               .where(F.col("end_pos") >= F.col("target"))
               .groupBy("store_id").agg(F.min(TIME).alias("target_time")))
    return (earliest.join(reached, "store_id")
            .select("store_id",
                    minutes_between("t0", "target_time").alias("minutes_to_fifth_accepted_transaction")))


def store_performance(fact: DataFrame, first_rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Store mart as the original SQL computes it over the as-written fact, of which ``fact``
    (``fact_by_total``) has a row for equal ones and ``first_rows`` those at each store's earliest time.

    One row per store id and store attributes: distinct accepted
    transactions, the sum of their fact amounts (shares, in that model),
    the first accepted time and the quirky minutes to fifth transaction.
    """
    totals = fact.groupBy(*STORE_COLUMNS).agg(
        F.count_distinct(_accepted("transaction_id")).alias("nr_accepted_transactions"),
        F.sum(F.when(is_accepted(), _amount_of_all())).alias("total_accepted_transactions_amount"),
        F.min(_accepted(TIME)).alias("first_accepted_transaction_happened_at"))
    return (totals.join(_as_written_minutes(fact, first_rows), "store_id", "left")
            .select(*STORE_COLUMNS, "minutes_to_fifth_accepted_transaction",
                    "nr_accepted_transactions", "total_accepted_transactions_amount",
                    "first_accepted_transaction_happened_at", loaded_at(run_ts)))


def _amount_of_all():
    """Amount of all fact rows that a row of ``fact_by_total`` stands for."""
    return (F.col("transaction_amount") * F.col("products")).cast("decimal(38,6)")


def device_performance(fact: DataFrame) -> DataFrame:
    """Device-type mart as the original SQL computes it over the as-written fact (``fact_by_total``).

    The SQL takes each row's percentage of its type's amount, deduplicates
    (type, device, store, time, status, percentage) and sums.  The
    percentage is a fixed multiple of the amount within a type, so this is
    100 x (sum of amount over the distinct rows) / (sum over all rows): two
    grouped sums instead of a window over a handful of huge type partitions.
    """
    overall = fact.groupBy("device_type").agg(
        F.count_distinct("store_id").alias("nr_stores_is_in"),
        F.sum(_amount_of_all()).alias("type_total"),
        F.min(TIME).alias("first_transaction_at"),
        F.max(TIME).alias("last_transaction_at"))
    distinct_sum = (fact.select("device_type", "device_id", "store_id", TIME,
                                "transaction_last_status", "transaction_amount")
                    .distinct()
                    .groupBy("device_type")
                    .agg(F.sum("transaction_amount").alias("distinct_total")))
    ratio = F.when(F.col("type_total") != 0,
                   100.0 * F.col("distinct_total").cast("double") / F.col("type_total").cast("double"))
    return (overall.join(distinct_sum, "device_type")
            .select("device_type", "nr_stores_is_in",
                    F.round(ratio, 2).alias("ratio_transactions"),
                    "first_transaction_at", "last_transaction_at"))


def minutes_to_nth_accepted(fact: DataFrame, n: int = 5) -> DataFrame:
    """Per store, minutes from its first to its n-th distinct accepted
    transaction (ordered by time, then id); NULL with fewer than n.  Every
    store of the fact gets a row."""
    pairs = fact.where(is_accepted()).select("store_id", "transaction_id", TIME).distinct()
    firsts = first_n_per_group(pairs, ["store_id"], [TIME, "transaction_id"], n)
    ends = firsts.groupBy("store_id").agg(
        F.min(F.when(F.col("rn") == 1, F.col(TIME))).alias("first_at"),
        F.max(F.when(F.col("rn") == n, F.col(TIME))).alias("nth_at"))
    return (fact.select("store_id").distinct()
            .join(ends, "store_id", "left")
            .select("store_id", minutes_between("first_at", "nth_at").alias("minutes")))


def store_performance_allocated(fact: DataFrame, run_ts: dt.datetime, n: int = 5) -> DataFrame:
    """Store mart as documented, over ``fact_allocated``: accepted count,
    accepted money (two places), first sale and minutes to the n-th sale."""
    totals = fact.groupBy(*STORE_COLUMNS).agg(
        F.count_distinct(_accepted("transaction_id")).alias("nr_accepted_transactions"),
        round_half_up(F.sum(_accepted("transaction_amount")), 2, "decimal(38,2)")
        .alias("total_accepted_transactions_amount"),
        F.min(_accepted(TIME)).alias("first_accepted_transaction_happened_at"))
    minutes = minutes_to_nth_accepted(fact, n).withColumnRenamed(
        "minutes", "minutes_to_fifth_accepted_transaction")
    return (totals.join(minutes, "store_id", "left")
            .select(*STORE_COLUMNS, "minutes_to_fifth_accepted_transaction",
                    "nr_accepted_transactions", "total_accepted_transactions_amount",
                    "first_accepted_transaction_happened_at", loaded_at(run_ts)))


def device_type_share(fact: DataFrame) -> DataFrame:
    """Each device type's percentage of all distinct accepted transactions."""
    accepted = fact.where(is_accepted()).select("device_type", "transaction_id")
    per_type = accepted.groupBy("device_type").agg(
        F.count_distinct("transaction_id").alias("n"))
    overall = accepted.agg(F.count_distinct("transaction_id").alias("total"))
    return (per_type.crossJoin(F.broadcast(overall))
            .select("device_type",
                    F.round(100.0 * F.col("n") / F.col("total"), 2).alias("perc_transactions")))
