"""The whole dimensional model for one set of raw exports and run parameters.

``Model`` builds every layer lazily from the three raw exports; each
attribute is a DataFrame plan, nothing runs until it is written or
collected.  ``Model.from_tables`` swaps in stored layers (for example those
published by the nightly build) so that later layers read them instead of
recomputing.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardmart.config import DEFAULT_CUTOFF, DEFAULT_RUN_TS
from cardmart.plans import bridges, dimensions, facts, marts, staging
from cardmart.sources.tables import RawExports, stored

#: Layers in build order; later ones read earlier ones.
LAYERS = [
    "stage_devices", "stage_stores", "stage_transactions",
    "dim_customers", "dim_devices", "dim_products", "dim_stores", "dim_transactions",
    "bridge_device_transactions", "bridge_product_transactions", "bridge_store_customers",
    "bridge_store_devices", "bridge_store_products",
    "fact_as_written", "fact_allocated",
    "store_performance", "device_performance", "store_performance_allocated",
    "device_type_share",
]

#: Layers below the facts that are computed from staged transactions.
FROM_TRANSACTIONS = {"dim_products", "dim_transactions", "bridge_device_transactions", "bridge_product_transactions",
                     "bridge_store_products"}


class Model:
    def __init__(self, raw_stores: DataFrame, raw_devices: DataFrame,
                 raw_transactions: DataFrame, cutoff: dt.date | None = DEFAULT_CUTOFF,
                 run_ts: dt.datetime = DEFAULT_RUN_TS, salt: str = "",
                 share_intermediates: bool = True):
        self.share_intermediates = share_intermediates
        self._provided: set[str] = set()
        self._shared: dict[str, DataFrame] = {}
        self.raw_stores = raw_stores
        self.raw_devices = raw_devices
        self.raw_transactions = raw_transactions
        self.cutoff = cutoff
        self.run_ts = run_ts
        self.salt = salt

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **params) -> "Model":
        raw = RawExports(spark, folder)
        return cls(raw.stores, raw.devices, raw.transactions, **params)

    def use(self, **tables: DataFrame) -> "Model":
        """Replace layers by given DataFrames (typically stored versions)."""
        for name, df in tables.items():
            if name not in LAYERS:
                raise KeyError(f"unknown layer {name!r}")
            self.__dict__[name] = df
            self._provided.add(name)
        return self

    def shared(self, name: str) -> DataFrame:
        """A layer that several computations read, materialised once.

        Unless the layer was supplied as a stored table, it is written to the
        shared work folder (reliable storage, so a lost executor
        does not force a recomputation from the raw exports) and read back by
        every consumer, layers built on it included.  With ``share_intermediates=False``
        the plan is returned as is.
        """
        if name in self._provided or not self.share_intermediates:
            return self.layer(name)
        if name not in self._shared:
            self._shared[name] = self.__dict__[name] = stored(self.layer(name))
        return self._shared[name]

    # staging
    @cached_property
    def stage_devices(self) -> DataFrame:
        return staging.stage_devices(self.raw_devices)

    @cached_property
    def stage_stores(self) -> DataFrame:
        return staging.stage_stores(self.raw_stores, self.salt)

    @cached_property
    def stage_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.raw_transactions, self.salt)

    def transactions_in_order(self) -> DataFrame:
        """``stage_transactions`` in the order of their ids, moved once for both."""
        if "stage_transactions" in self._provided:
            return self.stage_transactions.repartitionByRange("id").sortWithinPartitions("id")
        return staging.stage_transactions(self.raw_transactions, self.salt, in_order=True)

    @cached_property
    def stores_since(self) -> DataFrame:
        """Staged stores registered on or after the cutoff."""
        if "stage_stores" in self._provided:
            return self.stage_stores
        return staging.stage_stores(staging.raw_since(self.raw_stores, "store", self.cutoff),
                                    self.salt)

    @cached_property
    def transactions_since(self) -> DataFrame:
        """Staged transactions that happened on or after the cutoff."""
        if "stage_transactions" in self._provided:
            return self.stage_transactions
        return staging.stage_transactions(
            staging.raw_since(self.raw_transactions, "transaction", self.cutoff), self.salt)

    # dimensions
    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stores_since, self.cutoff, self.run_ts)

    @cached_property
    def dim_devices(self) -> DataFrame:
        return dimensions.dim_devices(self.stage_devices, self.run_ts)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.transactions_since, self.stage_devices, self.cutoff)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return dimensions.dim_stores(self.stores_since, self.cutoff, self.run_ts)

    @cached_property
    def dim_transactions(self) -> DataFrame:
        return dimensions.dim_transactions(self.transactions_since, self.cutoff, self.run_ts)

    # bridges
    @cached_property
    def bridge_device_transactions(self) -> DataFrame:
        return bridges.bridge_device_transactions(self.transactions_since, self.cutoff)

    @cached_property
    def bridge_product_transactions(self) -> DataFrame:
        return bridges.bridge_product_transactions(self.transactions_since, self.stage_devices,
                                                   self.cutoff)

    @cached_property
    def bridge_store_customers(self) -> DataFrame:
        return bridges.bridge_store_customers(self.stores_since, self.cutoff)

    @cached_property
    def bridge_store_devices(self) -> DataFrame:
        return bridges.bridge_store_devices(self.stage_devices)

    @cached_property
    def bridge_store_products(self) -> DataFrame:
        return bridges.bridge_store_products(self.transactions_since, self.stage_devices,
                                             self.cutoff)

    # facts
    def _stage_once(self) -> None:
        """Let the layers below the facts, which all read the transactions, share one staged copy."""
        if "stage_transactions" not in self._provided and not FROM_TRANSACTIONS <= self._provided:
            self.__dict__["transactions_since"] = self.shared("transactions_since")

    @cached_property
    def store_side(self) -> DataFrame:
        self._stage_once()
        return facts.store_side(self.dim_stores, self.bridge_store_customers, self.dim_customers,
                                self.bridge_store_devices, self.dim_devices,
                                self.bridge_device_transactions, self.dim_transactions)

    @cached_property
    def product_side(self) -> DataFrame:
        self._stage_once()
        return facts.product_side(self.bridge_store_products, self.dim_products)

    @cached_property
    def products_with_totals(self) -> DataFrame:
        return facts.with_totals(facts.store_totals(self.shared("store_side")), self.product_side)

    @cached_property
    def fact_as_written(self) -> DataFrame:
        return facts.fact_as_written(self.shared("store_side"), self.products_with_totals, self.run_ts)

    @cached_property
    def sharing_keys(self) -> DataFrame:
        return facts.sharing_keys(self.shared("store_side"))

    def repeatable_fact_rows(self) -> dict[str, DataFrame]:
        """Rows of each fact that can share their keys with others."""
        side, sharing = self.shared("store_side"), self.shared("sharing_keys")
        products = self.shared("products_with_totals")
        return {"as_written": facts.repeatable_as_written(side, sharing, products, self.run_ts),
                "allocated": facts.repeatable_allocated(side, sharing, products, self.bridge_product_transactions,
                                                        self.run_ts)}

    @cached_property
    def fact_by_total(self) -> DataFrame:
        """What the as-written marts and reports read: the as-written fact, a row for all equal ones."""
        return facts.fact_by_total(self.shared("store_side"), self.shared("products_with_totals"))

    @cached_property
    def fact_allocated(self) -> DataFrame:
        return facts.fact_allocated(self.store_side, self.product_side,
                                    self.bridge_product_transactions, self.run_ts)

    @cached_property
    def fact_allocated_with_source(self) -> DataFrame:
        """``fact_allocated`` plus ``source_amount``, the transaction's own amount."""
        return facts.fact_allocated(self.store_side, self.product_side,
                                    self.bridge_product_transactions, self.run_ts,
                                    keep_source_amount=True)

    # marts
    @cached_property
    def store_performance(self) -> DataFrame:
        first_rows = facts.first_fact_rows(self.shared("store_side"), self.shared("products_with_totals"), self.run_ts)
        return marts.store_performance(self.shared("fact_by_total"), first_rows, self.run_ts)

    @cached_property
    def device_performance(self) -> DataFrame:
        return marts.device_performance(self.shared("fact_by_total"))

    @cached_property
    def store_performance_allocated(self) -> DataFrame:
        return marts.store_performance_allocated(self.shared("fact_allocated"), self.run_ts)

    @cached_property
    def device_type_share(self) -> DataFrame:
        return marts.device_type_share(self.shared("fact_allocated"))

    def layer(self, name: str) -> DataFrame:
        return getattr(self, name)
