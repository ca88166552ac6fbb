"""Entry points: one function per question, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw export tables as Parquet
(``pay_stores``, ``pay_devices``, ``pay_transactions`` and, for some jobs,
``txn_reexport``, ``txn_export_lines`` and ``raw_workbooks``).  Each job
returns a DataFrame; jobs that keep state (merges, history, streams, the
nightly build) persist it under the session's checkpoint folder.
Run parameters default to those in ``cardmart.config``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardmart import schemas
from cardmart.config import DEFAULT_CUTOFF, DEFAULT_RUN_TS, run_stamp, work_root
from cardmart.functions import unknown_pseudonym
from cardmart.operators import history as history_ops
from cardmart.operators.graph import connected_components
from cardmart.operators.merge import merge_upsert
from cardmart.plans import (analytics, bridges, build, changes, checks, daily, dimensions, incremental, learning,
                            marts, reconcile, reports, staging)
from cardmart.plans.build import HISTORY, Warehouse
from cardmart.plans.model import Model
from cardmart.sources import delimited, workbooks
from cardmart.sources.ledger import Ledger
from cardmart.sources.tables import RawExports, TableStore, stored


def model(spark: SparkSession, data_dir: str, cutoff: dt.date | None = DEFAULT_CUTOFF,
          run_ts: dt.datetime = DEFAULT_RUN_TS) -> Model:
    return Model.from_folder(spark, data_dir, cutoff=cutoff, run_ts=run_ts)


def raw(spark: SparkSession, data_dir: str) -> RawExports:
    return RawExports(spark, data_dir)


# Staging, dimensions and bridges -------------------------------------------

def stage_devices(spark, data_dir):
    return model(spark, data_dir).stage_devices


def stage_stores(spark, data_dir):
    return model(spark, data_dir).stage_stores


def stage_transactions(spark, data_dir):
    return model(spark, data_dir).stage_transactions


def dim_customers(spark, data_dir):
    return model(spark, data_dir).dim_customers


def dim_devices(spark, data_dir):
    return model(spark, data_dir).dim_devices


def dim_products(spark, data_dir):
    return model(spark, data_dir).dim_products


def dim_stores(spark, data_dir):
    return model(spark, data_dir).dim_stores


def dim_transactions(spark, data_dir):
    return model(spark, data_dir).dim_transactions


def bridge_device_transactions(spark, data_dir):
    return model(spark, data_dir).bridge_device_transactions


def bridge_product_transactions(spark, data_dir):
    return model(spark, data_dir).bridge_product_transactions


def bridge_store_customers(spark, data_dir):
    return model(spark, data_dir).bridge_store_customers


def bridge_store_devices(spark, data_dir):
    return model(spark, data_dir).bridge_store_devices


def bridge_store_products(spark, data_dir):
    return model(spark, data_dir).bridge_store_products


# Facts and marts ------------------------------------------------------------

def fact_as_written(spark, data_dir):
    return model(spark, data_dir).fact_as_written


def fact_allocated(spark, data_dir):
    return model(spark, data_dir).fact_allocated


def store_performance(spark, data_dir):
    return model(spark, data_dir).store_performance


def device_performance(spark, data_dir):
    return model(spark, data_dir).device_performance


def store_performance_allocated(spark, data_dir):
    return model(spark, data_dir).store_performance_allocated


def device_type_share(spark, data_dir):
    return model(spark, data_dir).device_type_share


def minutes_to_nth_accepted(spark, data_dir, n: int = 5):
    return marts.minutes_to_nth_accepted(model(spark, data_dir).shared("fact_allocated"), n)


# Business questions -----------------------------------------------------------

def top_stores(spark, data_dir):
    return reports.top_stores(model(spark, data_dir).store_performance)


def top_stores_allocated(spark, data_dir):
    return reports.top_stores(model(spark, data_dir).store_performance_allocated)


def avg_amount_by_segment(spark, data_dir):
    return reports.avg_amount_by_segment(model(spark, data_dir).store_performance)


def avg_amount_by_segment_allocated(spark, data_dir):
    return reports.avg_amount_by_segment(model(spark, data_dir).store_performance_allocated)


def avg_minutes_to_fifth(spark, data_dir):
    return reports.avg_minutes_to_fifth(model(spark, data_dir).store_performance)


def avg_minutes_to_fifth_allocated(spark, data_dir):
    return reports.avg_minutes_to_fifth(model(spark, data_dir).store_performance_allocated)


def device_type_percentage(spark, data_dir):
    return reports.device_type_percentage(model(spark, data_dir).device_performance)


def top_products(spark, data_dir):
    m = model(spark, data_dir)
    return reports.top_products_by_total(m.fact_by_total, m.shared("products_with_totals"))


def top_products_allocated(spark, data_dir):
    return reports.top_products(model(spark, data_dir).fact_allocated)


# Analyses over the allocated fact ----------------------------------------------


def store_daily_accepted(spark, data_dir):
    return analytics.store_daily_accepted(model(spark, data_dir).fact_allocated)


def store_rolling_7day_amount(spark, data_dir):
    return analytics.store_rolling_7day_amount(store_daily_accepted(spark, data_dir))


def country_monthly_volume(spark, data_dir):
    return analytics.country_monthly_volume(model(spark, data_dir).fact_allocated)


def acceptance_rate_by_device_type(spark, data_dir):
    return analytics.acceptance_rate_by_device_type(model(spark, data_dir).fact_allocated)


def card_reuse_across_stores(spark, data_dir, k: int = 3):
    return analytics.card_reuse_across_stores(model(spark, data_dir).fact_allocated, k)


def customer_store_rollup(spark, data_dir):
    m = model(spark, data_dir)
    return analytics.customer_store_rollup(m.dim_customers, m.bridge_store_customers,
                                           m.bridge_store_devices, m.fact_allocated)


def store_activation_lag(spark, data_dir):
    return analytics.store_activation_lag(model(spark, data_dir).shared("fact_allocated"))


def dormant_stores(spark, data_dir, days: int = 30):
    m = model(spark, data_dir)
    return analytics.dormant_stores(m.dim_stores, m.shared("fact_allocated"), days)


def device_utilization(spark, data_dir):
    m = model(spark, data_dir)
    return analytics.device_utilization(m.dim_devices, m.bridge_device_transactions,
                                        m.dim_transactions)


def store_rank_in_country(spark, data_dir):
    return analytics.store_rank_in_country(model(spark, data_dir).store_performance_allocated)


def multi_product_share(spark, data_dir):
    return analytics.multi_product_share(model(spark, data_dir).shared("fact_allocated"))


def product_pairs(spark, data_dir):
    return analytics.product_pairs(model(spark, data_dir).shared("fact_allocated"))


def hourly_weekday_volume(spark, data_dir):
    return analytics.hourly_weekday_volume(model(spark, data_dir).dim_transactions)


def category_mix_by_country(spark, data_dir):
    return analytics.category_mix_by_country(model(spark, data_dir).fact_allocated)


def amount_sentinel_impact(spark, data_dir):
    return analytics.amount_sentinel_impact(model(spark, data_dir).fact_allocated_with_source)


def new_vs_returning_cards(spark, data_dir):
    return analytics.new_vs_returning_cards(model(spark, data_dir).shared("fact_allocated"))


def store_cohort_retention(spark, data_dir):
    return analytics.store_cohort_retention(model(spark, data_dir).shared("fact_allocated"))


def approx_top_products(spark, data_dir):
    return analytics.approx_top_products(model(spark, data_dir).fact_allocated)


def approx_distinct_cards_per_store(spark, data_dir):
    return analytics.approx_distinct_cards_per_store(model(spark, data_dir).fact_allocated)


def approx_amount_quantiles(spark, data_dir):
    m = model(spark, data_dir)
    return analytics.approx_amount_quantiles(m.fact_allocated, m.dim_transactions)


def stratified_sample_transactions(spark, data_dir, seed: int | None = None):
    """Per-status sample of the transaction dimension.  The seed used is
    logged and written to ``samples/last_seed.txt`` in the work folder."""
    from cardmart.operators.sampling import stratified_sample
    sample = stratified_sample(model(spark, data_dir).dim_transactions, "status", seed)
    logging.getLogger("cardmart").info("stratified sample seed: %d", sample.seed)
    TableStore(spark, work_root(spark)).put_text("samples/last_seed.txt", f"{sample.seed}\n")
    return sample.rows


# Data quality ---------------------------------------------------------------------

def _raw_tables(spark, data_dir):
    r = raw(spark, data_dir)
    return {"store": r.stores, "device": r.devices, "transaction": r.transactions}


def raw_row_quarantine(spark, data_dir):
    """Keep the raw rows that staging drops, with their reason, in one quarantine
    table per source, and return their counts."""
    store = table_store(spark, "quarantine", data_dir)
    return checks.raw_row_quarantine({
        source: store.write(staging.quarantine(df, source), source, "dropped", skip_if_done=True)
        for source, df in _raw_tables(spark, data_dir).items()})


def referential_orphans(spark, data_dir):
    m = model(spark, data_dir)
    return checks.referential_orphans(m.stage_stores, m.stage_devices, m.stage_transactions)


def _flagged(spark, data_dir, name: str, report: DataFrame) -> DataFrame:
    """The report, computed once.  If it shows violations they are logged as a warning and kept in the
    table ``failed_checks/<name>``, for the next step of a run to look at."""
    report = stored(report)
    failed = checks.findings(report)
    if not failed.isEmpty():
        logging.getLogger("cardmart").warning("%s: the check found violations", name)
        table_store(spark, "failed_checks", data_dir).write(failed, name, "current")
    return report


def _checked_layers(m: Model, declarations) -> dict[str, DataFrame]:
    """The layers named in ``declarations``; the fact, which the marts read
    too, is materialised once and read by all."""
    return {t: m.shared(t) if t == "fact_as_written" else m.layer(t) for t, _ in declarations}


def check_not_null_declared(spark, data_dir):
    m = model(spark, data_dir)
    tables = _checked_layers(m, checks.NOT_NULL_DECLARED)
    return _flagged(spark, data_dir, "not_null", checks.check_not_null(tables))


def check_unique_declared(spark, data_dir):
    m = model(spark, data_dir)
    tables = _checked_layers(m, checks.UNIQUE_DECLARED)
    return _flagged(spark, data_dir, "unique", checks.check_unique(tables))


def check_fact_grain(spark, data_dir):
    return checks.check_fact_grain(model(spark, data_dir).repeatable_fact_rows())


def product_key_collisions(spark, data_dir):
    m = model(spark, data_dir)
    return checks.product_key_collisions(m.stage_transactions, m.stage_devices, m.cutoff)


def conflicting_transaction_versions(spark, data_dir):
    return checks.conflicting_transaction_versions(model(spark, data_dir).dim_transactions)


def duplicate_export_rows(spark, data_dir):
    return checks.duplicate_export_rows(raw(spark, data_dir).transactions)


def late_arriving_transactions(spark, data_dir, hours: int = 24):
    m = model(spark, data_dir)
    return checks.late_arriving_transactions(m.stage_transactions, m.cutoff, hours)


def check_text_lengths(spark, data_dir):
    """Texts longer than the load schema declares, counted; their rows go to the quarantine."""
    store, tables = table_store(spark, "quarantine", data_dir), _raw_tables(spark, data_dir)
    return checks.check_text_lengths({
        source: store.write(checks.too_long(df, source), f"{source}_too_long", "dropped", skip_if_done=True)
        for source, df in tables.items()})


def _newest_run(ledger: Ledger, spark: SparkSession, data_dir: str, run_ts: dt.datetime) -> str:
    """The run that was built from these exports at this run time, or else a new one."""
    tag = f"{run_stamp(run_ts)}-{exports_tag(spark, data_dir)}"
    return next((run for run in ledger.finished if run.endswith(tag)), f"{len(ledger.finished):06d}-{tag}")


def checked_build(spark, data_dir, cutoff: dt.date | None = DEFAULT_CUTOFF, run_ts: dt.datetime = DEFAULT_RUN_TS):
    """The documented store mart from dimension rows that pass the declared checks; the others are
    set aside with a reason."""
    ledger = Ledger(spark, f"{dataset_folder(spark, data_dir)}/checked-{cutoff}")
    name = _newest_run(ledger, spark, data_dir, run_ts)
    if run := ledger.begin(name):
        build.checked_build(run, model(spark, data_dir, cutoff, run_ts))
    return ledger.report("store_performance_allocated", name)


def fact_changes_after_reexport(spark, data_dir, cutoff: dt.date | None = DEFAULT_CUTOFF,
                                run_ts: dt.datetime = DEFAULT_RUN_TS):
    """Bring the saved fact and marts up to date with the later export; fact rows added and removed."""
    ledger = Ledger(spark, f"{dataset_folder(spark, data_dir)}/facts-{cutoff}-{exports_tag(spark, data_dir)}", parts=8)
    base, r = model(spark, data_dir, cutoff, run_ts), raw(spark, data_dir)
    if run := ledger.begin("0-export"):
        changes.save_first(run, base)
        run.commit()
    if run := ledger.begin("1-reexport"):
        changes.apply_batch(ledger, run, base, Model(r.stores, r.devices, r.reexport, cutoff=cutoff, run_ts=run_ts))
        run.commit()
    return ledger.report("fact_changes", "1-reexport")


def lost_transactions(spark, data_dir):
    """Every exported transaction that never reaches the allocated fact, and why."""
    m = model(spark, data_dir)
    return reconcile.lost_transactions(m.raw_transactions, m.stage_transactions, m.stage_devices,
                                       m.stage_stores, m.fact_allocated, m.cutoff)


def restated_store_revenue(spark, data_dir):
    """Accepted money per store and month that the later export corrected."""
    m = model(spark, data_dir)
    before, after = _history_sources(spark, data_dir, m.cutoff, m.run_ts)
    later = bridges.bridge_device_transactions(staging.stage_transactions(raw(spark, data_dir).reexport),
                                               m.cutoff)
    return reconcile.restated_store_revenue(before, after, m.bridge_device_transactions.union(later),
                                            m.bridge_store_devices)


# Stateful runs: merges, history and warehouse builds -------------------------------


#: Run times of the daily run that follows the nightly build, and of the two
#: history runs (later than the load time, a day apart).
NEXT_RUN_TS = DEFAULT_RUN_TS + dt.timedelta(days=1)
HISTORY_RUNS = (DEFAULT_RUN_TS + dt.timedelta(hours=1), NEXT_RUN_TS + dt.timedelta(hours=1))


def table_store(spark: SparkSession, job: str, data_dir: str, *params) -> "TableStore":
    """The job's own versioned tables, under the shared work folder, kept apart
    per input folder, state of its files and parameters: an unchanged input
    resumes what an earlier run finished, a changed one is computed anew."""
    tag = hashlib.sha1(repr((data_dir.rstrip("/"), exports_tag(spark, data_dir), *params)).encode()).hexdigest()[:12]
    return TableStore(spark, f"{work_root(spark)}/cardmart/{job}/{tag}")


def exports_tag(spark: SparkSession, data_dir: str) -> str:
    """Short text that changes whenever an export file does."""
    return hashlib.sha1(repr(RawExports(spark, data_dir).file_state()).encode()).hexdigest()[:12]


def dataset_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder for tables that grow from run to run.  It belongs to the dataset, so it stays the
    same when exports are added or replaced."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/cardmart/dataset-{tag}"


def _warehouse(spark, data_dir, job, cutoff=DEFAULT_CUTOFF):
    """Tables built from the exports as they are now, and the dataset's one history."""
    history = TableStore(spark, f"{dataset_folder(spark, data_dir)}/{job}-history-{cutoff}")
    return Warehouse(table_store(spark, job, data_dir, str(cutoff)), history, f"-{exports_tag(spark, data_dir)}")


def nightly_full_build(spark, data_dir, cutoff: dt.date | None = DEFAULT_CUTOFF,
                       run_ts: dt.datetime = DEFAULT_RUN_TS):
    """Rebuild every layer from the raw exports, publish each table
    atomically, run the history snapshot, and return the published
    documented store mart."""
    wh = _warehouse(spark, data_dir, "warehouse", cutoff)
    built = wh.full_build(model(spark, data_dir, cutoff, run_ts))
    return built["store_performance_allocated"]


def incremental_daily_build(spark, data_dir, cutoff: dt.date | None = DEFAULT_CUTOFF,
                            first_run: dt.datetime = DEFAULT_RUN_TS,
                            next_run: dt.datetime = NEXT_RUN_TS):
    """Load the transaction export, then merge the later one into every layer by key; facts and marts
    change only where it touches them.  Returns the merged transaction dimension."""
    r = raw(spark, data_dir)
    ledger = Ledger(spark, f"{dataset_folder(spark, data_dir)}/model-{cutoff}-{exports_tag(spark, data_dir)}", parts=8)
    incremental.load_batch(ledger, model(spark, data_dir, cutoff, first_run))
    incremental.load_batch(ledger, Model(r.stores, r.devices, r.reexport, cutoff=cutoff, run_ts=next_run))
    return ledger.rows("dim_transactions", run_stamp(next_run))


def _later_transactions(spark, data_dir, cutoff, loaded):
    """Transaction dimension of the later export alone."""
    return dimensions.dim_transactions(staging.stage_transactions(raw(spark, data_dir).reexport), cutoff, loaded)


def _history_sources(spark, data_dir, cutoff, loaded):
    first = model(spark, data_dir, cutoff, loaded).dim_transactions
    return first, merge_upsert(first, _later_transactions(spark, data_dir, cutoff, loaded), ["id"])


def transactions_history_snapshot(spark, data_dir, cutoff: dt.date | None = DEFAULT_CUTOFF,
                                  loaded: dt.datetime = DEFAULT_RUN_TS,
                                  runs: tuple[dt.datetime, dt.datetime] = HISTORY_RUNS):
    """History of the transaction dimension over two runs: the first over the
    transaction export, the second after merging the re-export.  Both use
    one load time, so only real changes open versions."""
    wh = Warehouse(table_store(spark, "history", data_dir, str(cutoff), str(loaded)))
    first = wh.snapshot(model(spark, data_dir, cutoff, loaded).dim_transactions, runs[0])
    # What the first run left open is the dimension itself, so it isn't staged again.
    saved = history_ops.current_versions(first).drop(history_ops.VALID_FROM)
    return wh.snapshot(merge_upsert(saved, _later_transactions(spark, data_dir, cutoff, loaded), ["id"]), runs[1])


def snapshot_current_transactions(spark, data_dir):
    return history_ops.current_versions(transactions_history_snapshot(spark, data_dir))


def status_transition_counts(spark, data_dir):
    return history_ops.status_transitions(transactions_history_snapshot(spark, data_dir),
                                          HISTORY_RUNS[1])


def merge_new_columns_stores(spark, data_dir, cutoff: dt.date | None = DEFAULT_CUTOFF,
                             run_ts: dt.datetime = DEFAULT_RUN_TS,
                             split: dt.date = dt.date(2022, 12, 1)):
    """Upsert a batch of stores carrying ``customer_id`` into a store
    dimension that lacks it; the stored dimension gains the column."""
    from cardmart.functions import on_or_after
    from pyspark.sql import functions as F
    staged = model(spark, data_dir, cutoff, run_ts).stage_stores
    store = table_store(spark, "store_columns", data_dir, str(cutoff), str(split))
    target = dimensions.dim_stores(staged.where(~on_or_after("created_at", split)), cutoff, run_ts)
    target = store.write(target, "dim_stores", "0-target", skip_if_done=True)
    batch = (staged.where(on_or_after("created_at", split))
             .select("id", "name", "address", "city", "country", "typology", "created_at",
                     "customer_id").distinct()
             .select("id", "name", "address", "city", "country", "typology", "created_at",
                     dimensions.loaded_at(run_ts), "customer_id"))
    merged = merge_upsert(target, batch, ["id"], add_new_columns=True)
    return store.write(merged, "dim_stores", "1-" + run_stamp(run_ts), skip_if_done=True) \
        .select(*merged.columns).withColumn("customer_id", F.col("customer_id").cast("long"))


# Ingest: workbooks and delimited files -----------------------------------------------


def _ingest_workbooks(spark, data_dir, kind: str, schema):
    store = table_store(spark, "ingest", data_dir)
    rows = workbooks.load_workbooks(raw(spark, data_dir).workbooks, schema, f"{kind}_")
    return store.write(rows, f"raw_{kind}", "current")


def ingest_store_workbooks(spark, data_dir):
    """Load every store workbook into the raw store table (published, then returned)."""
    return _ingest_workbooks(spark, data_dir, "store", schemas.RAW_STORE)


def ingest_device_workbooks(spark, data_dir):
    return _ingest_workbooks(spark, data_dir, "device", schemas.RAW_DEVICE)


def ingest_transaction_workbooks(spark, data_dir):
    return _ingest_workbooks(spark, data_dir, "transaction", schemas.RAW_TRANSACTION)


def load_delimited_exports(spark, data_dir):
    """Parse the delimited export lines; valid rows go to the raw transaction
    table and invalid lines to the quarantine, both published."""
    store = table_store(spark, "ingest", data_dir)
    valid, quarantined = delimited.parse_lines(raw(spark, data_dir).export_lines)
    store.write(quarantined, "export_quarantine", "current")
    return store.write(valid, "raw_transaction_from_exports", "current")


def export_delimited(spark, data_dir, files: int | None = None):
    """Write the raw transaction table as delimited files (header in each)
    under the work folder and return the data line of every row."""
    transactions = raw(spark, data_dir).transactions
    store = table_store(spark, "export", data_dir)
    delimited.write_delimited(transactions, store.path("transaction_export", "current"), files)
    return delimited.format_lines(transactions)


# Daily loads -----------------------------------------------------------------------------


def daily_loads(spark: SparkSession, data_dir: str, cutoff: dt.date | None = DEFAULT_CUTOFF,
                run_ts: dt.datetime = DEFAULT_RUN_TS, parts: int = 8) -> Ledger:
    """Load every day of workbooks that isn't loaded yet, one run per day, and return the ledger.
    ``parts``: how finely the saved tables are cut; choose more for larger ones before the first load."""
    ledger = Ledger(spark, f"{dataset_folder(spark, data_dir)}/daily_loads-{cutoff}", parts)
    files = raw(spark, data_dir).daily_workbooks.select("path", "content")
    for day in daily.days_of(files.select("path")):
        daily.load_day(ledger, files, day, cutoff, run_ts)
    return ledger


def daily_workbook_loads(spark, data_dir):
    """The store mart after the last day's load."""
    return daily_loads(spark, data_dir).report("store_mart")


def daily_merchant_payouts(spark, data_dir):
    """What each merchant is owed from each day's exports."""
    return daily_loads(spark, data_dir).reports("payouts")


def past_store_marts(spark, data_dir, days: list[str] | None = None,
                     cutoff: dt.date | None = DEFAULT_CUTOFF):
    """The store mart as it stood after each day's load (or those of ``days``)."""
    ledger = daily_loads(spark, data_dir, cutoff)
    marts = [daily.past_store_mart(ledger, day, cutoff, DEFAULT_RUN_TS) for day in days or ledger.finished]
    return reduce(DataFrame.unionByName, [mart.checkpoint() for mart in marts])


# Graphs and learned models -------------------------------------------------------------


#: The refusal model trains on a wider window than the marts.
REFUSAL_CUTOFF = dt.date(2022, 9, 1)
REFUSAL_SPLIT = dt.datetime(2022, 12, 1)


def card_store_components(spark, data_dir):
    """Stores linked by shared cards, grouped transitively into networks."""
    from pyspark.sql import functions as F
    work_root(spark)
    fact = model(spark, data_dir).fact_allocated
    edges = (fact.where(F.col("transaction_card_number") != unknown_pseudonym())
             .select("store_id", F.col("transaction_card_number").alias("card")))
    labels = connected_components(fact.select("store_id"), edges, "store_id", "card")
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("store_id", "component", "size")


def product_association_rules(spark, data_dir):
    return learning.product_association_rules(model(spark, data_dir).fact_allocated)


def refusal_model(spark, data_dir, cutoff: dt.date = REFUSAL_CUTOFF,
                  split: dt.datetime = REFUSAL_SPLIT):
    """Train a refusal classifier on earlier transactions, save it, report its
    held-out area under the ROC curve, and return the scores of the later
    transactions."""
    m = model(spark, data_dir, cutoff)
    examples = learning.refusal_examples(m.dim_transactions, m.bridge_device_transactions,
                                         m.dim_devices)
    features = learning.refusal_features(examples)
    fitted, scored = learning.fit_refusal_model(features, split)
    store = table_store(spark, "refusal_model", data_dir, str(cutoff), str(split))
    fitted.write().overwrite().save(store.path("model", "current"))
    scored = store.write(scored, "scores", "current")
    auc = learning.area_under_roc(scored)
    store.put_text("held_out_auc.txt", f"{auc:.6f}\n")
    logging.getLogger("cardmart").info("refusal model held-out AUC %.4f", auc)
    return scored.select("id", "p_refused")


def store_segments(spark, data_dir, k: int = 5):
    return learning.store_segments(model(spark, data_dir).fact_allocated, k)


def store_volume_forecast(spark, data_dir):
    return learning.store_volume_forecast(store_daily_accepted(spark, data_dir))


def amount_anomaly_scores(spark, data_dir):
    return learning.amount_anomaly_scores(model(spark, data_dir).shared("fact_allocated_with_source"))
