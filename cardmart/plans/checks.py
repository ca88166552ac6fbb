"""Data-quality reports: each returns its findings as rows; empty passes."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.config import MAX_TEXT_CHARS
from cardmart.functions import product_key_text, seconds_between
from cardmart.plans.dimensions import sold_products
from cardmart.schemas import FACT_KEYS, RAW_SCHEMAS

#: Not-null checks declared on the model, as (table, column).
NOT_NULL_DECLARED = [
    ("stage_devices", "id"), ("stage_devices", "type"), ("stage_devices", "store_id"),
    ("dim_stores", "id"), ("dim_transactions", "id"), ("dim_customers", "id"),
    ("dim_devices", "id"), ("dim_products", "id"),
    ("fact_as_written", "store_id"), ("fact_as_written", "customer_id"),
    ("fact_as_written", "transaction_id"), ("fact_as_written", "device_id"),
    ("fact_as_written", "product_id"),
    ("store_performance", "store_id"), ("device_performance", "device_type"),
]

#: Single-column uniqueness checks declared on the model, as (table, column).
UNIQUE_DECLARED = [
    ("dim_stores", "id"), ("dim_transactions", "id"), ("dim_customers", "id"),
    ("dim_devices", "id"), ("dim_products", "id"),
    ("fact_as_written", "store_id"), ("fact_as_written", "customer_id"),
    ("fact_as_written", "transaction_id"), ("fact_as_written", "device_id"),
    ("fact_as_written", "product_id"),
    ("store_performance", "store_id"), ("device_performance", "device_type"),
]


def _by_table(declarations):
    tables: dict[str, list[str]] = {}
    for table, column in declarations:
        tables.setdefault(table, []).append(column)
    return tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _unpivot(df: DataFrame, columns: list[str], value) -> DataFrame:
    """One row per (row, column) with ``column_name`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def check_not_null(tables: dict[str, DataFrame], declarations=NOT_NULL_DECLARED) -> DataFrame:
    """Per declaration, the number of rows where the column is NULL."""
    frames = []
    for table, columns in _by_table(declarations).items():
        counts = tables[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c)
                                     for c in columns])
        frames.append(_unpivot(counts, columns, F.col)
                      .select(F.lit(table).alias("table_name"), "column_name",
                              F.col("value").cast("long").alias("violations")))
    return _union(frames)


def check_unique(tables: dict[str, DataFrame], declarations=UNIQUE_DECLARED) -> DataFrame:
    """Every non-NULL value found in more than one row, per declaration.

    All declared columns of a table are checked in one scan: each row is
    unpivoted into (column, value) pairs and counted with map-side
    aggregation.
    """
    frames = []
    for table, columns in _by_table(declarations).items():
        values = _unpivot(tables[table], columns, lambda c: F.col(c).cast("string"))
        frames.append(values.where(F.col("value").isNotNull())
                      .groupBy("column_name", "value").agg(F.count("*").alias("rows"))
                      .where(F.col("rows") > 1)
                      .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    return _union(frames)


def check_grain(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations held by more than one row (NULL equal to NULL)."""
    return df.groupBy(*keys).agg(F.count("*").alias("rows")).where(F.col("rows") > 1)


def check_fact_grain(facts: dict[str, DataFrame]) -> DataFrame:
    """Repeated five-key combinations of each fact."""
    return _union([check_grain(df, FACT_KEYS).select(F.lit(name).alias("fact"), *FACT_KEYS, "rows")
                   for name, df in facts.items()])


class CheckFailed(ValueError):
    """Tables break a check that they must pass before they are published."""


def findings(report: DataFrame) -> DataFrame:
    """The rows of a report that show a violation; those with a count of 0 pass."""
    return report.where("violations > 0") if "violations" in report.columns else report


def assert_passes(report: DataFrame) -> None:
    """Raise when a report holds findings."""
    bad = findings(report).limit(20).collect()
    if bad:
        raise CheckFailed(f"data quality check failed: {bad}")


def with_reason(dimension: DataFrame, key: str = "id") -> DataFrame:
    """``dimension`` with ``set_aside``: why a row breaks the declared checks, null if it doesn't.

    A key must be filled and unique.  Of rows that share one none is picked as the right one."""
    repeated = (dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
                .where("_rows > 1").select(key, F.lit(f"repeated {key}").alias("_repeated")))
    reason = F.when(F.col(key).isNull(), f"missing {key}").otherwise(F.col("_repeated"))
    return dimension.join(repeated, key, "left").select(*dimension.columns, reason.alias("set_aside"))


def too_long(raw: DataFrame, source: str, limit: int = MAX_TEXT_CHARS) -> DataFrame:
    """Raw rows with a text longer than the load schema declares; a strict load leaves them out."""
    return raw.where(reduce(lambda a, b: a | b, [F.char_length(c) > limit for c in _text_columns(source)],
                            F.lit(False)))


def _text_columns(source: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[source].fields if f.dataType.simpleString() == "string"]


def raw_row_quarantine(dropped: dict[str, DataFrame]) -> DataFrame:
    """Quarantined raw rows, counted by source and missing columns."""
    return _union([df.groupBy("source", "missing").agg(F.count("*").alias("rows"))
                   for df in dropped.values()])


def referential_orphans(stage_stores: DataFrame, stage_devices: DataFrame,
                        stage_transactions: DataFrame) -> DataFrame:
    """Staged transactions of unknown devices and staged devices of unknown stores."""
    device_ids = stage_devices.select(F.col("id").alias("parent_id")).distinct()
    store_ids = stage_stores.select(F.col("id").alias("parent_id")).distinct()
    txn = (stage_transactions.select(F.col("id").alias("child_id"),
                                     F.col("device_id").alias("parent_id"))
           .join(device_ids, "parent_id", "left_anti")
           .groupBy("child_id", "parent_id").agg(F.count("*").alias("rows"))
           .select(F.lit("transaction_device").alias("kind"), "child_id", "parent_id", "rows"))
    dev = (stage_devices.select(F.col("id").alias("child_id"),
                                F.col("store_id").alias("parent_id"))
           .join(store_ids, "parent_id", "left_anti")
           .groupBy("child_id", "parent_id").agg(F.count("*").alias("rows"))
           .select(F.lit("device_store").alias("kind"), "child_id", "parent_id", "rows"))
    return txn.unionByName(dev)


def product_key_collisions(stage_transactions: DataFrame, stage_devices: DataFrame,
                           cutoff: dt.date | None) -> DataFrame:
    """Product ids that the separator-less key gives to several distinct
    (store, sku, name) triples."""
    triples = sold_products(stage_transactions, stage_devices, cutoff)
    return (triples.groupBy(product_key_text("store_id", "product_sku", "product_name")
                            .alias("product_id"))
            .agg(F.count("*").alias("sources"))
            .where(F.col("sources") > 1))


VERSION_COLUMNS = ["category_name", "amount", "status", "card_number", "cvv",
                   "created_at", "happened_at"]


def conflicting_transaction_versions(dim_transactions: DataFrame) -> DataFrame:
    """Ids held more than once, with the columns whose values disagree
    (NULL counts as a value).  Uses min, max and NULL counts per column
    instead of distinct counts, so it is a single hash aggregation."""
    aggs = [F.count("*").alias("versions")]
    for c in VERSION_COLUMNS:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.count(c).alias(f"{c}__n")]
    grouped = dim_transactions.groupBy("id").agg(*aggs).where(F.col("versions") > 1)

    def differs(c):
        some_null = F.col(f"{c}__n") < F.col("versions")
        return ((F.col(f"{c}__min") != F.col(f"{c}__max"))
                | (some_null & (F.col(f"{c}__n") > 0)))

    differing = F.concat_ws(",", *[F.when(differs(c), F.lit(c)) for c in VERSION_COLUMNS])
    return grouped.select("id", "versions", differing.alias("differing"))


def duplicate_export_rows(raw_transactions: DataFrame) -> DataFrame:
    """Raw rows exported more than once, identical in every column."""
    return (raw_transactions.groupBy(*raw_transactions.columns)
            .agg(F.count("*").alias("copies")).where(F.col("copies") > 1))


def late_arriving_transactions(stage_transactions: DataFrame, cutoff: dt.date,
                               hours: int = 24) -> DataFrame:
    """Per export day: staged rows, rows exported more than ``hours`` after
    the sale, rows the cutoff leaves out although exported after it, and the
    largest lag in seconds."""
    lag = seconds_between("happened_at", "created_at")
    cut = F.lit(cutoff).cast("date")
    behind = (F.to_date("happened_at") < cut) & (F.to_date("created_at") >= cut)
    return (stage_transactions.groupBy(F.to_date("created_at").alias("export_date"))
            .agg(F.count("*").alias("rows"),
                 F.count(F.when(lag > hours * 3600, 1)).alias("late_rows"),
                 F.count(F.when(behind, 1)).alias("behind_cutoff_rows"),
                 F.max(lag).alias("max_lag_seconds")))


def check_text_lengths(raw: dict[str, DataFrame], limit: int = MAX_TEXT_CHARS) -> DataFrame:
    """Raw text values longer than the declared limit, per table and column,
    counted in characters."""
    frames = []
    for table, df in raw.items():
        text_cols = _text_columns(table)
        if not text_cols:
            continue
        lengths = _unpivot(df, text_cols, lambda c: F.char_length(F.col(c)))
        frames.append(lengths.where(F.col("value") > limit)
                      .groupBy("column_name")
                      .agg(F.count("*").alias("values"), F.max("value").cast("long").alias("longest"))
                      .select(F.lit(f"pay_{table}s").alias("table_name"), "column_name",
                              "values", "longest"))
    return _union(frames)
