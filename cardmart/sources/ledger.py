"""Tables that grow run by run, with a ledger of the runs that are finished.

A run brings new rows for some keys; they replace all saved rows of these keys.  Rows are
never forgotten: a replaced one is kept with the runs between which it was valid, so every
table can also be read as it stood after any earlier run.

* Valid rows lie in folders by a hash of their key.  A run reads only the parts that its keys
  fall into, and rewrites only those in which it replaces something; elsewhere it adds files.
* Replaced rows are written once, when they are closed, and never again.
* One small file per run, the pointer, names the folders of all tables.  It appears last, in
  one step: readers see a run's tables together or not at all, a stop at any moment leaves
  the state of the run before, and a finished run isn't repeated.

One run writes at a time.  Folders of a stopped run stay unused.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardmart.sources.tables import FileSystem

#: Run that brought a row, and run that replaced it (null while it is valid).
SINCE, UNTIL = "loaded_by_run", "replaced_by_run"

_PART = "_part"


class Ledger:
    """Tables under ``root``, cut by key into ``parts``; a ledger keeps the number it began with."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self.spark, self.root = spark, root.rstrip("/")
        self._fs = FileSystem(spark, self.root)
        pointers = self._fs.list_files(f"{self.root}/runs")
        self.state = (json.loads(self._fs.read_text(f"{self.root}/runs/{pointers[-1]}")) if pointers
                      else {"parts": parts, "runs": [], "tables": {}, "reports": {}})

    @property
    def finished(self) -> list[str]:
        """Names of the finished runs, in order."""
        return self.state["runs"]

    def begin(self, run: str) -> "Run | None":
        """The run of this name, or None if it is finished.  Runs are named in time order."""
        if run in self.finished:
            return None
        if self.finished and run < self.finished[-1]:
            raise ValueError(f"run {run} comes after {self.finished[-1]}, which is finished already")
        return Run(self, run)

    def has(self, table: str) -> bool:
        return table in self.state["tables"]

    def rows(self, table: str, as_of: str | None = None) -> DataFrame:
        """Valid rows of a table, now or after the run ``as_of``."""
        saved = self.state["tables"][table]
        valid = self._read(saved, [p for parts in saved["valid"].values() for p in parts])
        if as_of is not None:
            closed = self._read(saved, saved["closed"], closed=True)
            valid = (valid.where(F.col(SINCE) <= as_of)
                     .unionByName(closed.where((F.col(SINCE) <= as_of) & (F.col(UNTIL) > as_of)).drop(UNTIL)))
        return valid.drop(SINCE)

    def versions(self, table: str) -> DataFrame:
        """All rows that a table ever had, with the runs that brought and replaced them."""
        saved = self.state["tables"][table]
        valid = self._read(saved, [p for parts in saved["valid"].values() for p in parts])
        return valid.withColumn(UNTIL, F.lit(None).cast("string")).unionByName(
            self._read(saved, saved["closed"], closed=True))

    def report(self, name: str, run: str | None = None) -> DataFrame:
        """What the run (by default the last one) published under this name."""
        return self.spark.read.parquet(self.state["reports"][name][run or self.finished[-1]])

    def reports(self, name: str) -> DataFrame:
        """What all runs published under this name."""
        return self.spark.read.parquet(*self.state["reports"][name].values())

    def _read(self, saved: dict, folders: list[str], closed: bool = False) -> DataFrame:
        schema = T.StructType.fromJson(saved["schema"]).add(SINCE, T.StringType())
        schema = schema.add(UNTIL, T.StringType()) if closed else schema
        return (self.spark.read.schema(schema).parquet(*folders) if folders
                else self.spark.createDataFrame([], schema))


class Run:
    """Changes of one run, seen by others once it is committed."""

    def __init__(self, ledger: Ledger, name: str):
        self.name, self._ledger = name, ledger
        self._after = Ledger.__new__(Ledger)
        self._after.__dict__ = ledger.__dict__ | {"state": json.loads(json.dumps(ledger.state))}

    def _new_folder(self, table: str, kind: str) -> str:
        return f"{self._ledger.root}/data/{table}/{self.name}-{kind}-{uuid.uuid4().hex}"

    def _write_parts(self, df: DataFrame, table: str, kind: str) -> tuple[str, list[int]]:
        """Write rows in folders by part; the folder, and the parts that have rows.  Each task writes
        a file of its own per part: bringing a part together first would move all rows once more."""
        folder = self._new_folder(table, kind)
        df.write.partitionBy(_PART).parquet(folder)
        found = FileSystem(self._ledger.spark, folder).list_dirs(folder)
        return folder, [int(name.split("=")[1]) for name in found if name.startswith(_PART)]

    def _part(self, keys: list[str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(self._after.state["parts"])).cast("int")

    def add(self, table: str, rows: DataFrame, keys: list[str]) -> None:
        """Save rows whose keys the table doesn't have yet.  Columns that it lacks are added, null in earlier rows."""
        saved = self._after.state["tables"].setdefault(
            table, {"schema": rows.schema.jsonValue(), "valid": {}, "closed": [], "added": [], "replaced": []})
        known = {field["name"] for field in saved["schema"]["fields"]}
        saved["schema"]["fields"] += [f for f in rows.schema.jsonValue()["fields"] if f["name"] not in known]
        new, parts = self._write_parts(rows.withColumn(SINCE, F.lit(self.name)).withColumn(_PART, self._part(keys)),
                                       table, "new")
        saved |= {"added": [f"{new}/{_PART}={part}" for part in parts], "replaced": []}
        for part in parts:
            saved["valid"].setdefault(str(part), []).append(f"{new}/{_PART}={part}")

    def replace(self, table: str, rows: DataFrame, keys: list[str], gone: DataFrame | None = None) -> None:
        """Let ``rows`` take the place of all valid rows with their keys.  ``gone`` has keys whose
        rows go as well, whether or not new ones come."""
        before = {part: list(folders) for part, folders
                  in self._after.state["tables"].get(table, {}).get("valid", {}).items()}
        self.add(table, rows, keys)
        saved, name = self._after.state["tables"][table], F.lit(self.name)
        replacing = self.added(table).select(*keys)
        affected = {folder.rsplit("=", 1)[1] for folder in saved["added"]}
        if gone is not None:
            replacing = replacing.union(gone.select(*keys))
            affected |= {str(r.part) for r in gone.select(self._part(keys).alias("part")).distinct().collect()}
        old = [folder for part in affected for folder in before.get(part, [])]
        if not old:
            return
        replacing = replacing.distinct()
        closed, hit = self._write_parts(
            self._after._read(saved, old).join(replacing, keys, "left_semi").withColumn(UNTIL, name)
            .withColumn(_PART, self._part(keys)), table, "closed")
        if hit:
            saved["replaced"] = [f"{closed}/{_PART}={part}" for part in hit]
            saved["closed"] += saved["replaced"]
            touched = self._after._read(saved, [folder for part in hit for folder in before[str(part)]])
            kept, left = self._write_parts(touched.join(replacing, keys, "left_anti")
                                           .withColumn(_PART, self._part(keys)), table, "kept")
            for part in map(str, hit):
                added = saved["valid"][part][len(before[part]):]
                saved["valid"][part] = [f"{kept}/{_PART}={part}"] * (int(part) in left) + added

    def rows(self, table: str) -> DataFrame:
        """Valid rows of a table, this run's included."""
        return self._after.rows(table)

    def added(self, table: str) -> DataFrame:
        """Rows of a table that this run has brought."""
        saved = self._after.state["tables"][table]
        return self._after._read(saved, saved["added"]).drop(SINCE)

    def replaced(self, table: str) -> DataFrame:
        """Rows of a table that this run has replaced."""
        saved = self._after.state["tables"][table]
        return self._after._read(saved, saved["replaced"], closed=True).drop(SINCE, UNTIL)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Save a result of this run next to those of earlier ones."""
        folder = self._new_folder(name, "report")
        rows.write.parquet(folder)
        self._after.state["reports"].setdefault(name, {})[self.name] = folder
        return self._ledger.spark.read.parquet(folder)

    def commit(self) -> None:
        """Finish the run: from now on all its tables are the current ones."""
        state = self._after.state
        state["runs"].append(self.name)
        self._ledger._fs.publish_text(f"{self._ledger.root}/runs/{len(state['runs']):08d}.json", json.dumps(state))
        self._ledger.state = state
