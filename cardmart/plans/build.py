"""Warehouse runs: the nightly full build and the checked build.

Each layer is published as a version of a table in a ``TableStore``, named
by the run stamp.  A version appears only once Spark has committed it, so
readers never see half a table; a rerun with the same run time skips the
layers already published and redoes the rest from the same inputs, which
makes an interrupted run resumable and a repeated one a no-op.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from cardmart.config import run_stamp
from cardmart.operators.history import snapshot
from cardmart.plans import checks
from cardmart.plans.model import LAYERS, Model
from cardmart.sources.ledger import Run
from cardmart.sources.tables import TableStore, stored

HISTORY = "dim_transactions_history"

#: Layers written in the order of a key: looking up single ids or a batch's id range reads few files.
#: Staged transactions are too; they come in that order (``Model.transactions_in_order``).
KEY_ORDER = {"stage_devices": ["id"], "stage_stores": ["id"],
             "store_performance": ["store_id"], "store_performance_allocated": ["store_id"]}

#: Dimensions whose ids are declared to be filled and unique.
CHECKED_DIMENSIONS = ["dim_stores", "dim_customers", "dim_devices", "dim_products", "dim_transactions"]


def checked_build(run: Run, model: Model) -> None:
    """Build the documented fact and store mart from dimension rows that pass the declared checks.

    Each dimension is published together with ``<name>_set_aside``, its other rows and why.  If a check
    still fails the run isn't committed, and what was published before stays."""
    passed = {}
    for name in CHECKED_DIMENSIONS:
        judged = stored(checks.with_reason(model.layer(name)))
        run.publish(f"{name}_set_aside", judged.where("set_aside IS NOT NULL"))
        passed[name] = run.publish(name, judged.where("set_aside IS NULL").drop("set_aside"))
    model.use(**passed)
    fact = run.publish("fact_allocated", model.fact_allocated)
    mart = run.publish("store_performance_allocated", model.use(fact_allocated=fact).store_performance_allocated)

    ids = [(name, "id") for name in CHECKED_DIMENSIONS]
    checks.assert_passes(checks.check_not_null(passed, ids))
    checks.assert_passes(checks.check_unique(passed | {"mart": mart}, [*ids, ("mart", "store_id")]))
    checks.assert_passes(checks.check_fact_grain({"allocated": fact}))
    run.commit()


class Warehouse:
    """Published tables in ``store``.  The history may have a store of its own, which outlives a change of
    the exports; ``state`` then names the exports that a version comes from."""

    def __init__(self, store: TableStore, history: TableStore | None = None, state: str = ""):
        self.store, self.history, self.state = store, history or store, state

    def publish(self, name: str, df: DataFrame, run_ts: dt.datetime) -> DataFrame:
        return self.store.write(df, name, run_stamp(run_ts), skip_if_done=True, ordered_by=KEY_ORDER.get(name))

    def full_build(self, model: Model, with_history: bool = True) -> dict[str, DataFrame]:
        """Rebuild every layer from the raw exports, replacing earlier contents,
        then run one history snapshot at the model's run time."""
        run_ts = model.run_ts
        built = {}
        for name in LAYERS:
            layer = model.transactions_in_order() if name == "stage_transactions" else model.layer(name)
            built[name] = self.publish(name, layer, run_ts)
            model.use(**{name: built[name]})
        if with_history:
            built[HISTORY] = self.snapshot(built["dim_transactions"], run_ts, distinct_source=True)
        return built

    def snapshot(self, source: DataFrame, run_ts: dt.datetime,
                 compare_cols: list[str] | None = None, distinct_source: bool = False) -> DataFrame:
        """History run at ``run_ts`` on top of the newest history before it."""
        before = self.history.latest(HISTORY, run_stamp(run_ts))
        versions = snapshot(self.history.read(HISTORY, before) if before else None, source, run_ts, compare_cols,
                            distinct_source)
        return self.history.write(versions, HISTORY, run_stamp(run_ts) + self.state, skip_if_done=True)
