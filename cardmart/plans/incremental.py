"""The model kept current by batches of exports, at the cost of what a batch changes.

Every layer is a table of a ``Ledger``.  A batch's rows replace the saved rows with their keys; what
that changes is then followed upwards:

* transactions that the batch brings, or whose device, store or products it changes, get new rows in
  the allocated fact, and their stores new rows in its mart;
* in the as-written fact a row depends on all sales of its store and on the totals of its products,
  so the stores of these transactions are computed again, with those that share a product id with them.

All else stays as saved.  A batch becomes visible in one step and is never applied twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.config import run_stamp
from cardmart.operators.history import VALID_FROM, VALID_TO
from cardmart.plans import facts, marts
from cardmart.plans.changes import only, row_changes
from cardmart.plans.model import Model
from cardmart.sources.ledger import SINCE, UNTIL, Ledger, Run
from cardmart.sources.tables import stored

#: Layers of which a batch brings some rows, and the keys by which these replace saved ones.
MERGED = {
    "dim_transactions": ["id"],
    "dim_products": ["id"],
    "bridge_device_transactions": ["transaction_id", "device_id"],
    "bridge_product_transactions": ["transaction_id", "product_id"],
    "bridge_store_products": ["store_id", "product_id"],
}
#: Layers that every batch brings in full, since stores and devices are exported whole.  Stores and
#: merchants that are gone from the export are kept; devices aren't.
WHOLE = {"dim_stores": ["id"], "dim_customers": ["id"], "bridge_store_customers": ["store_id", "customer_id"],
         "dim_devices": ["id"], "bridge_store_devices": ["device_id"]}
DEVICE_LAYERS = ("dim_devices", "bridge_store_devices")


def _content(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "loaded_at"]


def _union(keys: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, keys).distinct()


def replace_changed(ledger: Ledger, run: Run, name: str, new: DataFrame) -> None:
    """Replace the saved rows of a layer that comes in full, but only where more than the load time differs."""
    keys = WHOLE[name]
    if not ledger.has(name) or set(new.columns) - set(ledger.rows(name).columns):
        run.replace(name, new, keys)
        return
    new, saved = stored(new), ledger.rows(name)
    if name not in DEVICE_LAYERS:
        saved = saved.join(new.select(*keys).distinct(), keys, "left_semi")
    changed = stored(row_changes(saved, new, _content(new)).select(*keys).distinct())
    run.replace(name, new.join(changed, keys, "left_semi"), keys, gone=changed)


def changed_keys(run: Run, name: str, key: str, to: str) -> DataFrame:
    """Values of ``key`` in the rows that this run has added, removed or changed, as a column ``to``."""
    added = run.added(name)
    return row_changes(run.replaced(name), added, _content(added)).select(F.col(key).alias(to)).distinct()


def touched_transactions(run: Run) -> DataFrame:
    """(transaction_id) of all transactions whose fact rows this run can change.

    Merchants need no look: one enters the model only together with a store."""
    stores = _union([changed_keys(run, "dim_stores", "id", "store_id"),
                     changed_keys(run, "bridge_store_customers", "store_id", "store_id")])
    devices = _union([changed_keys(run, "dim_devices", "id", "device_id"),
                      changed_keys(run, "bridge_store_devices", "device_id", "device_id"),
                      run.rows("bridge_store_devices").join(stores, "store_id", "left_semi").select("device_id")])
    products = _union([changed_keys(run, "dim_products", "id", "product_id"),
                       changed_keys(run, "bridge_store_products", "product_id", "product_id")])
    return _union([
        run.added("dim_transactions").select(F.col("id").alias("transaction_id")),
        run.added("bridge_device_transactions").select("transaction_id"),
        run.added("bridge_product_transactions").select("transaction_id"),
        run.rows("bridge_device_transactions").join(devices, "device_id", "left_semi").select("transaction_id"),
        run.rows("bridge_product_transactions").join(products, "product_id", "left_semi").select("transaction_id")])


def _merged(run: Run, batch: Model, **layers: DataFrame) -> Model:
    """The model over all saved rows, with some layers given."""
    saved = {name: run.rows(name) for name in (*MERGED, *WHOLE)}
    return Model(None, None, None, batch.cutoff, batch.run_ts).use(**saved | layers)


def _update_allocated(run: Run, batch: Model, touched: DataFrame, fact: DataFrame) -> None:
    run.replace("fact_allocated", fact, ["transaction_id"], gone=touched)
    stores = stored(_union([run.added("fact_allocated").select("store_id"),
                            run.replaced("fact_allocated").select("store_id")]))
    rows = run.rows("fact_allocated").join(stores, "store_id", "left_semi")
    run.replace("store_performance_allocated", marts.store_performance_allocated(rows, batch.run_ts),
                ["store_id"], gone=stores)
    run.publish("device_type_share", marts.device_type_share(run.rows("fact_allocated")))


def _stores_to_total(ledger: Ledger, run: Run, touched: DataFrame, side: DataFrame) -> DataFrame:
    """(store_id) of stores whose as-written rows change: those of the touched transactions, now and
    before, and those that use a product id of theirs, because its total changes."""
    before = ledger.rows("fact_by_total").join(touched, "transaction_id", "left_semi")
    sold = stored(_union([side.select("store_id"), before.select("store_id")]))
    offers = run.rows("bridge_store_products")
    shared = offers.join(offers.join(sold, "store_id", "left_semi").select("product_id").distinct(),
                         "product_id", "left_semi").select("store_id")
    return stored(_union([sold, shared]))


def _update_as_written(ledger: Ledger, run: Run, batch: Model, touched: DataFrame, side: DataFrame) -> None:
    """The as-written fact is saved with one row for all equal ones (``facts.fact_by_total``).
    ``side``: the touched transactions with device, store and merchant."""
    if ledger.finished:
        stores = _stores_to_total(ledger, run, touched, side)
        devices = run.rows("bridge_store_devices").join(stores, "store_id", "left_semi")
        side = stored(_merged(run, batch, bridge_store_devices=devices).store_side)
    else:
        stores = stored(side.select("store_id").distinct())
    run.replace("store_totals", facts.store_totals(side), ["store_id"], gone=stores)
    products = stored(facts.with_totals(run.rows("store_totals"), _merged(run, batch).product_side)
                      .join(stores, "store_id", "left_semi"))

    run.replace("fact_by_total", facts.fact_by_total(side, products), ["store_id"], gone=stores)
    rows = run.rows("fact_by_total").join(stores, "store_id", "left_semi")
    first_rows = facts.first_fact_rows(side, products, batch.run_ts)
    run.replace("store_performance", marts.store_performance(rows, first_rows, batch.run_ts), ["store_id"], gone=stores)
    run.publish("device_performance", marts.device_performance(run.rows("fact_by_total")))


def load_batch(ledger: Ledger, batch: Model) -> None:
    """Merge a batch of exports into the saved model, unless its run time is loaded already.

    The first batch is the whole export.  Later ones hold new or changed transactions, and the
    store and device exports as they are now."""
    run = ledger.begin(run_stamp(batch.run_ts))
    if run is None:
        return
    staged = Model(None, None, None, batch.cutoff, batch.run_ts).use(
        stage_stores=stored(batch.stores_since), stage_devices=stored(batch.stage_devices),
        stage_transactions=stored(batch.transactions_since))

    def merge(name: str) -> None:
        if name in WHOLE:
            replace_changed(ledger, run, name, staged.layer(name))
        else:
            run.replace(name, staged.layer(name), MERGED[name])

    # The layers are independent, and many of their jobs are too short to fill a cluster.
    with ThreadPoolExecutor(max_workers=3) as pool:
        list(pool.map(merge, [*MERGED, *WHOLE]))
    merged = _merged(run, batch)
    if ledger.finished:
        touched = stored(touched_transactions(run))
        merged = only(merged, touched)
    else:
        touched = run.rows("dim_transactions").select(F.col("id").alias("transaction_id")).distinct()
    side = stored(merged.store_side)
    _update_allocated(run, batch, touched, facts.fact_allocated(
        side, merged.product_side, merged.bridge_product_transactions, batch.run_ts))
    _update_as_written(ledger, run, batch, touched, side)
    run.commit()


def history(ledger: Ledger, name: str = "dim_transactions") -> DataFrame:
    """All versions of a layer's rows with the run times between which each was valid.

    A ledger writes a replaced row once, when it is replaced, so this costs the runs nothing."""
    def time(run: str):
        return F.to_timestamp(F.concat(run, F.lit("Z")), "yyyyMMdd'T'HHmmssSSSSSSX")  # run stamps are in UTC

    versions = ledger.versions(name)
    return versions.select(*versions.drop(SINCE, UNTIL).columns, time(SINCE).alias(VALID_FROM),
                           time(UNTIL).alias(VALID_TO))
