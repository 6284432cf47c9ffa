"""Where the audit keeps its results: Parquet tables under one root folder.

Nothing here deletes or overwrites earlier output.  Every write goes to a
new folder and becomes visible by a small commit that names it:

* Tables kept by cycle (scored rows, registry, cases, code summaries) get a
  new load per write.  The `cycle_loads` snapshot names the current load of
  every cycle, for all these tables at once; readers join it (a broadcast,
  one row per cycle), so Spark prunes the scan to current loads.  Rescoring
  a cycle writes a new load and moves the pointer; purging a cycle drops it
  from the pointer.  No other cycle's rows are read or written.
* Tables that change as a whole (code dimension, notes, case state) are
  snapshots: `<table>/v=000007.<attempt>/`, committed by appending one row
  to `<table>.commits` once the data is written.  Readers take the highest
  committed version; a repeated attempt of the same version (a replayed
  streaming batch) writes identical content beside it.
* Audit tables (processing log, quarantine) and the ledgers of streams are
  appended.

Old loads and versions stay until an operator's retention job removes them.
All reads and writes, commit logs included, go through Spark, so the root
can be on any file system Spark supports.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyscope.sources.cycle_files import CYCLE_KEY


def new_id() -> str:
    """A unique, time-ordered id for one write."""
    return f"r{uuid.uuid1().int >> 64:016x}{uuid.uuid4().hex[:8]}"


@dataclass
class AuditStore:
    """Tables of one audit installation under `root`: any file system Spark
    reads and writes (shared disk, HDFS, object store)."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    # Snapshots ---------------------------------------------------------------

    def _commit(self, table: str):
        """The last committed (version, folder) of `table`: one row per completed
        write, appended after its data is in place."""
        log = self._read(self.path(f"{table}.commits"))
        return None if log is None else log.agg(F.max(F.struct("version", "folder"))).first()[0]

    def latest_version(self, table: str) -> int | None:
        last = self._commit(table)
        return last and last["version"]

    def read_snapshot(self, table: str) -> DataFrame | None:
        last = self._commit(table)
        return self.spark.read.parquet(f"{self.path(table)}/{last['folder']}") if last else None

    def write_snapshot(self, table: str, df: DataFrame, version: int | None = None) -> int:
        """Write `df` as a new version of `table` (or as the given version, so
        that repeating a streaming batch writes the same version again), then
        commit it."""
        if version is None:
            latest = self.latest_version(table)
            version = 1 if latest is None else latest + 1
        folder = f"v={version:06d}.{new_id()}"
        df.write.mode("errorifexists").parquet(f"{self.path(table)}/{folder}")
        commit = self.spark.createDataFrame([(version, folder)], "version int, folder string")
        commit.write.mode("append").parquet(self.path(f"{table}.commits"))
        return version

    # Tables kept by cycle ------------------------------------------------------

    def write_load(self, table: str, rows: DataFrame, load: str) -> DataFrame:
        """Write `rows` as part of a load that `publish` makes current, and read them back."""
        path = f"{self.path(table)}/load={load}"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def write_facts(self, scored: DataFrame, load: str) -> DataFrame:
        """`write_load` of scored rows, in a folder per cycle.

        Small cycles get one file each and large ones several of even size.
        """
        path = f"{self.path('facts')}/load={load}"
        (scored.hint("rebalance", *CYCLE_KEY).write.mode("errorifexists").partitionBy(*CYCLE_KEY).parquet(path))
        return self.spark.read.parquet(path)

    def publish(self, load: str, cycles: DataFrame) -> None:
        """Make a load current for `cycles`, in all tables kept by cycle."""
        marks = cycles.select(*CYCLE_KEY).distinct().withColumn("load", F.lit(load))
        previous = self.read_snapshot("cycle_loads")
        current = marks if previous is None else previous.join(
            F.broadcast(marks.select(*CYCLE_KEY)), CYCLE_KEY, "left_anti").unionByName(marks)
        self.write_snapshot("cycle_loads", current)

    def purge_cycles(self, cycles: DataFrame) -> None:
        """Stop serving what is kept for `cycles` (the files stay)."""
        previous = self.read_snapshot("cycle_loads")
        if previous is not None:
            self.write_snapshot("cycle_loads", previous.join(
                F.broadcast(cycles.select(*CYCLE_KEY)), CYCLE_KEY, "left_anti"))

    def read_cycles(self, table: str) -> DataFrame | None:
        """The rows of a table kept by cycle, from the current load of every cycle."""
        loads = self.read_snapshot("cycle_loads")
        rows = None if loads is None else self._read(self.path(table))
        return None if rows is None else rows.join(F.broadcast(loads), CYCLE_KEY + ["load"], "left_semi").drop("load")

    def read_facts(self) -> DataFrame | None:
        """Stored scored rows of every cycle."""
        return self.read_cycles("facts")

    # Appends ---------------------------------------------------------------

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def append_new(self, table: str, df: DataFrame, key: list[str]) -> None:
        """Append the rows of `df` whose key `table` doesn't hold yet, so that repeating a job adds nothing."""
        earlier = self.read_appended(table)
        if earlier is not None:
            df = df.join(earlier.select(*key).distinct(), key, "left_anti")
        self.append(table, df)

    def read_appended(self, table: str) -> DataFrame | None:
        return self._read(self.path(table))
