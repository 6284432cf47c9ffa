"""File exports for other stores and for reviewers: CSV with header rows,
JSON documents per dashboard section.

All writers are distributed Spark writes into a new folder per export
(an existing folder is an error, never replaced), partitioned where a
consumer reads one part (a cycle, a section) at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tallyscope.plans.exports import dashboard_documents
from tallyscope.plans.reports import AuditFrames, latest_scored_rows
from tallyscope.plans.scoring import SCORED_COLUMNS
from tallyscope.sources.cycle_files import CYCLE_KEY


def _csv(df: DataFrame, out: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(out)


def write_csv_exports(frames: AuditFrames, out: str, sample_rows: int = 100) -> None:
    """Three CSV exports with header rows under `out`:
    `latest_rows` (the most recently processed scored rows), `cycles` (the
    registry) and `cycle_rows` (every scored row, one folder per cycle)."""
    _csv(latest_scored_rows(frames, sample_rows).coalesce(1), f"{out}/latest_rows")
    _csv(frames.registry.coalesce(1), f"{out}/cycles")
    _csv(frames.scored.select(*SCORED_COLUMNS), f"{out}/cycle_rows", CYCLE_KEY)


def write_dashboard_json(frames: AuditFrames, out: str, as_of: dt.datetime) -> None:
    """The dashboard's JSON documents, one folder per section, one document
    per line."""
    (dashboard_documents(frames, as_of).write.mode("errorifexists")
     .partitionBy("section").text(out))
