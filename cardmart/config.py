"""Run parameters and session settings shared by all jobs."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

#: First calendar date a model keeps; rows dated earlier are behind the cutoff.
DEFAULT_CUTOFF = dt.date(2022, 10, 1)

#: Load time stamped on model rows when a job is not given one.  A fixed
#: literal keeps reruns reproducible; production callers pass the real run time.
DEFAULT_RUN_TS = dt.datetime(2023, 2, 15, 0, 0, 0, tzinfo=dt.timezone.utc)

#: Value that stands in for a missing transaction amount or cvv.
AMOUNT_SENTINEL = -9999

#: Placeholder for a missing text value.
UNKNOWN = "Unknown"

#: Longest text the raw load schema declares (varchar(200)).
MAX_TEXT_CHARS = 200

#: Session settings the jobs are planned for.  Adaptive execution re-plans
#: joins at runtime (broadcasting sides found to be small, splitting skewed
#: partitions), and UTC keeps timestamp arithmetic free of zone shifts.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cardmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for persisted tables, stream state and checkpoints.

    It lies in the cluster's checkpoint folder (``spark.checkpoint.dir``), so every
    executor reaches it and it outlives lost executors and the session: the
    next session finds what this one saved.  (Spark's own checkpoints go to a
    folder that is new for each session.)  Only a local-mode session without
    the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared)
        return shared.rstrip("/") + "/cardmart-work"
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example on HDFS or object storage) before running jobs")
        root = tempfile.mkdtemp(prefix="cardmart-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_stamp(run_ts: dt.datetime) -> str:
    """Folder-safe text of a run time, sortable in time order."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.strftime("%Y%m%dT%H%M%S%f")
