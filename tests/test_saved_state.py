"""What jobs save outlives the session, and follows the input."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from cardmart import jobs
from cardmart.sources.tables import TableStore

_HISTORY_RUN = """
import datetime as dt, sys
from cardmart.config import build_session, work_root
from cardmart.plans.build import Warehouse
from cardmart.sources.tables import TableStore
shared, day, status = sys.argv[1:]
spark = build_session("local[1]", shuffle_partitions=1, extra={"spark.checkpoint.dir": shared})
rows = spark.createDataFrame([(1, status)], "id long, last_status string")
history = Warehouse(TableStore(spark, work_root(spark))).snapshot(rows, dt.datetime(2023, 1, int(day)), ["last_status"])
print("versions", history.count())
"""


def test_a_second_session_continues_the_history(tmp_path):
    counts = []
    for day, status in (("1", "pending"), ("2", "accepted")):
        done = subprocess.run([sys.executable, "-c", _HISTORY_RUN, str(tmp_path), day, status], text=True,
                              capture_output=True, check=True, cwd=os.path.dirname(os.path.dirname(__file__)))
        counts.append(done.stdout.split()[-1])
    assert counts == ["1", "2"]


def test_changed_input_gives_a_new_result(spark, data_root, tmp_path):
    first = jobs.raw(spark, f"{data_root}/sf0.001")
    for name in ("pay_devices", "pay_transactions"):
        getattr(first, name.removeprefix("pay_")).write.parquet(f"{tmp_path}/{name}.parquet")
    stores = first.stores.where("id IS NOT NULL").orderBy("id").persist()
    stores.limit(10).write.parquet(f"{tmp_path}/pay_stores.parquet")
    run = dt.datetime(2023, 2, 15)
    before = jobs.merge_new_columns_stores(spark, str(tmp_path), run_ts=run).count()
    store = jobs.table_store(spark, "probe", str(tmp_path)).root
    assert store == jobs.table_store(spark, "probe", str(tmp_path)).root
    stores.withColumn("name", F.col("name")).write.mode("overwrite").parquet(f"{tmp_path}/pay_stores.parquet")
    assert store != jobs.table_store(spark, "probe", str(tmp_path)).root
    assert jobs.merge_new_columns_stores(spark, str(tmp_path), run_ts=run).count() > before


def test_tables_in_key_order_are_read_in_part(spark, tmp_path):
    rows = spark.range(20000).select(((F.col("id") * 7919) % 20000).alias("id"), F.lit("text").alias("v"))
    read = {}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files for few rows
    try:
        for name, order in (("as it comes", None), ("by id", ["id"])):
            table = TableStore(spark, str(tmp_path)).write(rows.repartition(8), name, "1", ordered_by=order)
            some = table.where("id >= 19000")
            assert len(some.collect()) == 1000
            scan = some._jdf.queryExecution().executedPlan().collectLeaves().head()
            read[name] = scan.metrics().apply("numOutputRows").value()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert read["as it comes"] == 20000 and read["by id"] < 10000


def test_dropped_rows_are_kept_with_their_reason(spark, data_root):
    folder = f"{data_root}/sf0.001"
    counted = {(r.source, r.missing): r.rows for r in jobs.raw_row_quarantine(spark, folder).collect()}
    store = jobs.table_store(spark, "quarantine", folder)
    kept = store.read("transaction").where("created_at IS NULL AND id IS NOT NULL AND device_id IS NOT NULL")
    assert kept.count() == counted["transaction", "created_at"] > 0
