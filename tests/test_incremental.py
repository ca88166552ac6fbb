"""A model kept current by batches equals one computed from all merged layers."""

import datetime as dt
from decimal import Decimal

from cardmart import jobs, schemas
from cardmart.operators.history import snapshot
from cardmart.operators.merge import merge_upsert
from cardmart.plans import incremental
from cardmart.plans.model import Model
from cardmart.sources.ledger import Ledger
from compare import data_dir
from micro import CUTOFF, DEVICES, RUN_TS, STORES, micro_model, ts
from pyspark.sql import functions as F


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.drop("loaded_at").collect())


def _merged_in_full(batches):
    """The model over layers that are merged as whole tables."""
    first, *others = batches
    layers = {name: first.layer(name) for name in (*incremental.MERGED, *incremental.WHOLE)}
    for batch in others:
        for name, keys in (incremental.MERGED | incremental.WHOLE).items():
            new = batch.layer(name)
            layers[name] = new if name in incremental.DEVICE_LAYERS else merge_upsert(layers[name], new, keys)
    return Model(None, None, None, first.cutoff, others[-1].run_ts).use(**layers)


def _assert_current(ledger, whole):
    for name in (*incremental.MERGED, *incremental.WHOLE, "fact_allocated", "store_performance_allocated",
                 "store_performance"):
        assert _rows(ledger.rows(name)) == _rows(whole.layer(name).select(*ledger.rows(name).columns)), name
    for name in ("device_performance", "device_type_share"):
        assert _rows(ledger.report(name)) == _rows(whole.layer(name)), name


def test_batches_give_the_model_of_all_exports(spark, data_root, tmp_path):
    r = jobs.raw(spark, data_dir("sf0.001"))
    moved = r.stores.where("id IS NOT NULL").agg(F.max("id")).first()[0]
    # Made up for the test: the third day moves some devices to another store and renames that store.
    devices = r.devices.withColumn("store_id", F.when(F.col("id") % 9 == 0, moved).otherwise(F.col("store_id")))
    stores = r.stores.withColumn("name", F.when(F.col("id") == moved, "Renamed").otherwise(F.col("name")))
    days = [dt.datetime(2023, 3, day, 1, 2, 3, 456, tzinfo=dt.timezone.utc) for day in (1, 2, 3)]
    batches = [Model(r.stores, r.devices, r.transactions, run_ts=days[0]),
               Model(r.stores, r.devices, r.reexport, run_ts=days[1]),
               Model(stores, devices, r.reexport.where("id % 50 = 0"), run_ts=days[2])]
    for batch in [*batches, batches[-1]]:  # the last one again changes nothing
        incremental.load_batch(Ledger(spark, str(tmp_path), parts=4), batch)
    ledger = Ledger(spark, str(tmp_path))
    assert len(ledger.finished) == 3
    _assert_current(ledger, _merged_in_full(batches))

    history, current = None, None
    for batch in batches:
        new = batch.dim_transactions
        current = new if current is None else merge_upsert(current, new, ["id"])
        history = snapshot(history, current, batch.run_ts)
    versions = incremental.history(ledger)
    assert versions.columns == history.columns and versions.where("valid_to IS NOT NULL").count() > 0
    assert versions.exceptAll(history).count() == history.exceptAll(versions).count() == 0


def test_a_small_batch_leaves_other_stores_alone(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), parts=4)
    incremental.load_batch(ledger, micro_model(spark))
    opened, sold = ts("2023-01-01 08:00:00"), ts("2023-01-01 12:00:00")  # made up for the test
    store = (5, "New", "5 New St", "Porto", "PT", opened, "Cafe", 500)
    sale = (90, 50, "tea", "T", "food", Decimal(7), "accepted", "00000090", 900, sold, sold)
    next_run = RUN_TS + dt.timedelta(days=1)
    incremental.load_batch(ledger, Model(
        spark.createDataFrame([*STORES, store], schemas.RAW_STORE),
        spark.createDataFrame([*DEVICES, (50, 1, 5)], schemas.RAW_DEVICE),
        spark.createDataFrame([sale], schemas.RAW_TRANSACTION), cutoff=CUTOFF, run_ts=next_run))
    assert {r.id for r in ledger.rows("dim_stores").collect()} == {1, 2, 5}
    assert {r.id for r in ledger.rows("dim_customers").collect()} == {100, 500}
    for name in ("store_performance_allocated", "store_performance"):
        assert {1, 5} <= {r.store_id for r in ledger.rows(name).collect()}
        last = ledger.rows(name).agg(F.max("loaded_at")).first()[0]
        assert {r.store_id for r in ledger.rows(name).where(F.col("loaded_at") == last).collect()} == {5}


def test_a_batch_adds_columns_to_a_saved_table(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), parts=2)
    for name, rows, schema in (("1", [(1, "a"), (2, "b")], "id long, v string"), ("2", [(2, 5)], "id long, w int")):
        run = ledger.begin(name)
        run.replace("t", spark.createDataFrame(rows, schema), ["id"])
        run.commit()
    assert sorted(map(tuple, ledger.rows("t").collect()), key=str) == [(1, "a", None), (2, None, 5)]
