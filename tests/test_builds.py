"""Builds that check, follow changes, and remember earlier ones."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardmart import jobs
from cardmart.plans import build, changes, checks
from cardmart.plans.model import Model
from cardmart.sources.ledger import Ledger
from compare import data_dir


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_a_checked_build_sets_aside_what_breaks_the_checks(spark, data_root, tmp_path, monkeypatch):
    folder, ledger = data_dir("sf0.001"), Ledger(spark, str(tmp_path))
    build.checked_build(ledger.begin("1"), jobs.model(spark, folder))
    m, kept, aside = jobs.model(spark, folder), {}, 0
    for name in build.CHECKED_DIMENSIONS:
        rows = F.count("*").over(Window.partitionBy("id"))
        kept[name] = m.layer(name).withColumn("_n", rows).where("_n = 1 AND id IS NOT NULL").drop("_n")
        assert _rows(ledger.report(name)) == _rows(kept[name])
        apart = ledger.report(f"{name}_set_aside")
        assert _rows(apart.drop("set_aside").union(kept[name])) == _rows(m.layer(name))
        aside += apart.where("set_aside = 'repeated id'").count()
    assert aside > 0
    mart = ledger.report("store_performance_allocated")
    assert _rows(mart) == _rows(m.use(**kept).store_performance_allocated)
    assert mart.count() == mart.select("store_id").distinct().count() > 0

    # Without setting rows aside a check fails, and the build before stays the current one.
    monkeypatch.setattr(checks, "with_reason", lambda df: df.withColumn("set_aside", F.lit(None).cast("string")))
    with pytest.raises(checks.CheckFailed):
        build.checked_build(ledger.begin("2"), jobs.model(spark, folder))
    assert Ledger(spark, str(tmp_path)).finished == ["1"]


def test_a_batch_changes_only_what_it_touches(spark, data_root, tmp_path):
    r = jobs.raw(spark, data_dir("sf0.001"))
    base, batch = jobs.model(spark, r.folder), Model(r.stores, r.devices, r.reexport)
    ledger = Ledger(spark, str(tmp_path), parts=4)
    run = ledger.begin("1")
    changes.save_first(run, base)
    run.commit()
    for name in ("2", "3"):
        run = ledger.begin(name)
        changes.apply_batch(ledger, run, base, batch)
        run.commit()
    whole = changes.merged_model(jobs.model(spark, r.folder), batch)
    after = whole.fact_allocated
    assert _rows(ledger.report("fact_changes", "2")) == _rows(
        changes.row_changes(base.fact_allocated, after, changes.CHANGE_COLUMNS))
    assert ledger.report("fact_changes", "2").count() > 0 and ledger.report("fact_changes", "3").count() == 0
    assert _rows(ledger.rows("fact").drop("loaded_at")) == _rows(after.drop("loaded_at"))
    assert _rows(ledger.rows("store_mart")) == _rows(whole.store_performance_allocated)
    assert _rows(ledger.report("device_mart")) == _rows(whole.device_type_share)


def test_nightly_runs_over_different_exports_share_one_history(spark, data_root, tmp_path):
    r = jobs.raw(spark, data_dir("sf0.001"))
    r.stores.write.parquet(f"{tmp_path}/pay_stores.parquet")
    r.devices.write.parquet(f"{tmp_path}/pay_devices.parquet")
    sales = r.transactions.where("id IS NOT NULL AND happened_at >= '2022-10-01'").persist()
    first = sales.agg(F.min("id")).first()[0]
    for day, status in ((1, "pending"), (2, "accepted")):  # made up for the test
        sales.withColumn("status", F.when(F.col("id") == first, status).otherwise(F.col("status"))).write.mode(
            "overwrite").parquet(f"{tmp_path}/pay_transactions.parquet")
        jobs.nightly_full_build(spark, str(tmp_path), run_ts=dt.datetime(2023, 3, day, tzinfo=dt.timezone.utc))
    history = jobs._warehouse(spark, str(tmp_path), "warehouse").history.read(build.HISTORY)
    versions = history.where(F.col("id") == first).select("status", "valid_to").distinct().collect()
    assert {(v.status, v.valid_to is None) for v in versions} == {("pending", False), ("accepted", True)}


def test_overlong_rows_and_violations_are_kept(spark, data_root):
    folder = data_dir("sf0.01")
    counted = {(r.table_name, r.column_name): r["values"] for r in jobs.check_text_lengths(spark, folder).collect()}
    kept = jobs.table_store(spark, "quarantine", folder).read("transaction_too_long")
    assert kept.where("char_length(product_name) > 200").count() == counted.get(("pay_transactions", "product_name"), 0)
    assert sum(counted.values()) > 0
    report = jobs.check_unique_declared(spark, data_dir("sf0.001"))
    flagged = jobs.table_store(spark, "failed_checks", data_dir("sf0.001")).read("unique")
    assert flagged.count() == report.count() > 0
