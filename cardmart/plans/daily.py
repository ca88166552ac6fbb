"""The daily load: one run per day of workbook exports, each building on the days before.

A run cleans the day's workbooks, lets their stores, devices and transactions replace what was
saved under the same ids, and publishes the store mart and the day's merchant payouts.  All of it
appears at once in a ``Ledger``, which also remembers replaced rows, so that the mart of any
earlier day can be computed again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmart.config import AMOUNT_SENTINEL
from cardmart.functions import is_accepted
from cardmart.plans import staging
from cardmart.plans.model import Model
from cardmart.schemas import RAW_SCHEMAS
from cardmart.sources.ledger import Ledger, Run
from cardmart.sources.workbooks import load_workbooks

_CLEAN = {"store": staging.stage_stores, "device": staging.stage_devices,
          "transaction": staging.stage_transactions}


def day_of(path: Column) -> Column:
    """The day folder that a workbook lies in, such as 2022-12-12."""
    return F.regexp_extract(path, r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)


def days_of(files: DataFrame) -> list[str]:
    """Days that have workbooks, in order."""
    days = files.select(day_of(F.col("path")).alias("day")).where("day <> ''").distinct()
    return sorted(r.day for r in days.collect())


def saved_model(rows, cutoff: dt.date | None, run_ts: dt.datetime) -> Model:
    """The model over saved rows; ``rows`` gives those of a kind."""
    return Model(None, None, None, cutoff, run_ts).use(**{f"stage_{kind}s": rows(kind) for kind in _CLEAN})


def load_day(ledger: Ledger, files: DataFrame, day: str, cutoff: dt.date | None, run_ts: dt.datetime) -> None:
    """Load the workbooks of one day, unless that is done already."""
    run = ledger.begin(day)
    if run is None:
        return
    today = files.where(day_of(F.col("path")) == day)

    def load(kind: str) -> None:
        rows = load_workbooks(today, RAW_SCHEMAS[kind], f"{kind}_").drop("source_path")
        run.replace(kind, _CLEAN[kind](rows), ["id"])

    # A day is small next to what is saved; its many short jobs needn't wait for each other.
    with ThreadPoolExecutor() as pool:
        list(pool.map(load, _CLEAN))
        mart = pool.submit(lambda: run.publish(
            "store_mart", saved_model(run.rows, cutoff, run_ts).store_performance_allocated))
        run.publish("payouts", payouts(run))
        mart.result()
    run.commit()


# Payouts ------------------------------------------------------------------------------


def transaction_values(transactions: DataFrame) -> DataFrame:
    """(id, value): the distinct accepted amounts of each transaction, added up."""
    amounts = transactions.select("id", F.when(is_accepted("status") & (F.col("amount") != AMOUNT_SENTINEL),
                                               F.col("amount")).alias("amount")).distinct()
    return amounts.groupBy("id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,0)").alias("value"))


def owners(transactions: DataFrame, devices: DataFrame, stores: DataFrame) -> DataFrame:
    """(id, customer_id) of transactions: the one merchant whose store has the device, null if there
    are none or several."""
    merchants = (transactions.select("id", "device_id").distinct()
                 .join(devices.select(F.col("id").alias("device_id"), "store_id").distinct(), "device_id", "left")
                 .join(stores.select(F.col("id").alias("store_id"), "customer_id").distinct(), "store_id", "left"))
    return merchants.groupBy("id").agg(
        F.when(F.min("customer_id") == F.max("customer_id"), F.min("customer_id")).alias("customer_id"))


def payouts(run: Run) -> DataFrame:
    """(day, customer_id, sales, corrections) of the run's day.

    Only transactions that the day's files bring can change their value.  New ones are booked to
    their merchant for good; changes of earlier ones go to the merchant they were booked to."""
    before = transaction_values(run.replaced("transaction")).withColumnRenamed("value", "_before")
    today = run.added("transaction")
    changes = transaction_values(today).join(before, "id", "left")
    new = changes.where("_before IS NULL").select("id")
    run.add("booking", owners(today.join(new, "id", "left_semi"), run.rows("device"), run.rows("store")), ["id"])
    change = F.col("value") - F.coalesce("_before", F.lit(0))

    def total(counted: Column) -> Column:
        return F.coalesce(F.sum(F.when(counted, change)), F.lit(0)).cast("decimal(38,0)")

    return (changes.where(change != 0).join(run.rows("booking"), "id")
            .groupBy("customer_id").agg(total(F.col("_before").isNull()).alias("sales"),
                                        total(F.col("_before").isNotNull()).alias("corrections"))
            .select(F.lit(run.name).cast("date").alias("day"), "customer_id", "sales", "corrections"))


# Earlier days --------------------------------------------------------------------------


def past_store_mart(ledger: Ledger, day: str, cutoff: dt.date | None, run_ts: dt.datetime) -> DataFrame:
    """The store mart as it stood after the load of ``day``, from the rows that were valid then."""
    mart = saved_model(lambda kind: ledger.rows(kind, day), cutoff, run_ts).store_performance_allocated
    return mart.select(F.lit(day).cast("date").alias("as_of"), *mart.drop("loaded_at").columns)
