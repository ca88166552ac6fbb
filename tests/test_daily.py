"""Runs that build on each other: the ledger, and daily loads of workbooks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardmart import jobs, schemas
from cardmart.config import DEFAULT_CUTOFF, DEFAULT_RUN_TS
from cardmart.plans import daily
from cardmart.plans.model import Model
from cardmart.sources.ledger import Ledger
from cardmart.sources.workbooks import load_workbooks
from compare import data_dir


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_runs_replace_rows_and_remember_them(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), parts=4)
    loads = {"1": [(k, "old") for k in range(40)] + [(7, "second row")], "2": [(7, "new"), (99, "new")], "3": [(99, "newer")]}
    for name, rows in loads.items():
        run = ledger.begin(name)
        run.replace("t", spark.createDataFrame(rows, "id long, v string"), ["id"])
        assert ledger.finished == list(loads)[:int(name) - 1]  # nothing shows before the commit
        if name == "2":
            assert _rows(run.replaced("t")) == [("7", "old"), ("7", "second row")] and run.added("t").count() == 2
            # Only the parts that lose a row are written again.
            parts = run._after.state["tables"]["t"]["valid"].values()
            assert sum("-kept-" in folder for part in parts for folder in part) == 1
        run.commit()
    assert ledger.begin("3") is None
    with pytest.raises(ValueError):
        ledger.begin("0")
    again = Ledger(spark, str(tmp_path))
    others = [(str(k), "old") for k in range(40) if k != 7]
    assert _rows(again.rows("t")) == sorted([*others, ("7", "new"), ("99", "newer")])
    assert _rows(again.rows("t", "2")) == sorted([*others, ("7", "new"), ("99", "new")])
    assert _rows(again.rows("t", "1")) == sorted([*others, ("7", "old"), ("7", "second row")])


def test_a_stopped_run_leaves_the_state_before_it(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), parts=2)
    for name in ("1", "2"):
        run = ledger.begin(name)
        run.replace("t", spark.createDataFrame([(1, name)], "id long, v string"), ["id"])
        if name == "1":
            run.commit()  # the second run ends here
    later = Ledger(spark, str(tmp_path))
    assert later.finished == ["1"] and _rows(later.rows("t")) == [("1", "1")]
    run = later.begin("2")
    run.replace("t", spark.createDataFrame([(1, "again")], "id long, v string"), ["id"])
    run.commit()
    assert _rows(later.rows("t")) == [("1", "again")] and _rows(later.rows("t", "1")) == [("1", "1")]


def _saved(files, kind, days):
    """Cleaned rows of all days, of each id those of its last day."""
    each = [daily._CLEAN[kind](load_workbooks(files.where(F.col("path").contains(day)), schemas.RAW_SCHEMAS[kind], f"{kind}_"))
            .withColumn("day", F.lit(day)) for day in days]
    rows = each[0]
    for other in each[1:]:
        rows = rows.unionByName(other)
    last = rows.groupBy("id").agg(F.max("day").alias("day"))
    return rows.join(last, ["id", "day"]).drop("day").persist()


def test_daily_loads_equal_a_full_build(spark, data_root, tmp_path):
    files = jobs.raw(spark, data_dir("sf0.001")).daily_workbooks
    days = daily.days_of(files)[:3]
    marts = []
    for day in days:  # one ledger object per day, as in separate sessions
        daily.load_day(Ledger(spark, str(tmp_path), 4), files, day, DEFAULT_CUTOFF, DEFAULT_RUN_TS)
        marts.append(_rows(Ledger(spark, str(tmp_path)).report("store_mart").drop("loaded_at")))
    daily.load_day(Ledger(spark, str(tmp_path)), files, days[-1], DEFAULT_CUTOFF, DEFAULT_RUN_TS)  # changes nothing
    ledger = Ledger(spark, str(tmp_path))
    assert ledger.finished == days and marts[0] != marts[2]

    saved = {kind: _saved(files, kind, days) for kind in daily._CLEAN}
    full = Model(None, None, None, DEFAULT_CUTOFF, DEFAULT_RUN_TS).use(**{f"stage_{kind}s": df for kind, df in saved.items()})
    assert _rows(ledger.report("store_mart")) == _rows(full.store_performance_allocated)
    for day, mart in zip(days, marts, strict=True):
        past = daily.past_store_mart(ledger, day, DEFAULT_CUTOFF, DEFAULT_RUN_TS)
        assert _rows(past.drop("as_of")) == mart and {r.as_of for r in past.collect()} == {dt.date.fromisoformat(day)}

    paid = ledger.reports("payouts")
    value = daily.transaction_values(saved["transaction"]).agg(F.sum("value")).first()[0]
    assert paid.agg(F.sum(F.col("sales") + F.col("corrections"))).first()[0] == value > 0
    assert paid.where("corrections <> 0").count() > 0 and paid.count() == paid.select("day", "customer_id").distinct().count()
