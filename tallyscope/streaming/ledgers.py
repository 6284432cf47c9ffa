"""Streams that keep a ledger up to date: monthly posting totals, case
workflow state, and analyst note intake.

What a ledger must remember (posting and note ids, running totals, the latest
update of each case) is keyed state that Spark keeps in RocksDB beside the
stream's checkpoint.  A batch reads and writes only the keys it brings, and
adds only what it changed to the ledger's table, so its cost doesn't grow with
the ledger's age.

A batch repeated after a failure starts from the state before it and adds the
same rows again.  Readers keep one row for each key, so restarts neither lose
nor repeat data.  Sums count distinct postings and the latest update wins by
(updated_at, update_id), so late and repeated delivery end in the same ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyscope.plans.workflow import CASE_MATCH, NOTE_COLUMNS, latest_case_updates, validate_notes
from tallyscope.sinks.store import AuditStore
from tallyscope.streaming.cycles import STATE_STORE

TOTALS_KEY = ["bill_type", "billing_code", "year", "month"]


def _start(changes: DataFrame, writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    changes.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def _start_changes(changes: DataFrame, store: AuditStore, table: str, checkpoint: str,
                   available_now: bool) -> StreamingQuery:
    """Add the keys that each batch changed to `table`, with their new values."""
    def add(batch: DataFrame, batch_id: int) -> None:
        store.append(table, batch.withColumn("batch", F.lit(batch_id).cast("bigint")))

    return _start(changes, changes.writeStream.outputMode("update").foreachBatch(add), checkpoint, available_now)


def start_posting_totals(postings_stream: DataFrame, store: AuditStore, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep monthly totals per code current as postings arrive.

    Re-sent copies are dropped by their posting id, however late they come.  A
    late posting still lands in its billing month.
    """
    totals = (postings_stream.select("posting_id", *TOTALS_KEY, "amount").dropDuplicates(["posting_id"])
              .groupBy(*TOTALS_KEY)
              .agg(F.sum("amount").cast("decimal(20,2)").alias("total_amount"), F.count(F.lit(1)).alias("postings")))
    return _start_changes(totals, store, "posting_totals", checkpoint, available_now)


def read_posting_totals(store: AuditStore) -> DataFrame:
    """The total of each code and month after the last batch that changed it."""
    last = F.max_by(F.struct("total_amount", "postings"), "batch").alias("last")
    return store.read_appended("posting_totals").groupBy(*TOTALS_KEY).agg(last).select(*TOTALS_KEY, "last.*")


def start_case_status(updates_stream: DataFrame, store: AuditStore, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the latest valid status update of each case."""
    return _start_changes(latest_case_updates(updates_stream), store, "case_updates", checkpoint, available_now)


def read_case_state(store: AuditStore) -> DataFrame:
    return latest_case_updates(store.read_appended("case_updates"))


def start_note_intake(notes_stream: DataFrame, cases: DataFrame, store: AuditStore,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate notes as they arrive, each note_id once; rejected ones are kept with their reason."""
    checked = validate_notes(notes_stream.dropDuplicates(["note_id"]), cases)
    writer = checked.writeStream.outputMode("append").format("parquet").option("path", store.path("note_intake"))
    return _start(checked, writer, checkpoint, available_now)


def read_note_intake(store: AuditStore) -> DataFrame:
    """All notes received; Spark's file sink lists each batch's files once, also if the batch was repeated."""
    return store.read_appended("note_intake")


def accepted_from_intake(intake: DataFrame) -> DataFrame:
    return intake.filter("accepted").select(*NOTE_COLUMNS)


# DuckDB statement of the final posting totals: each posting id once.
POSTING_TOTALS_SQL = """
SELECT bill_type, billing_code, year, month, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       count(*) AS postings
FROM (SELECT DISTINCT ON (posting_id) * FROM charge_postings)
GROUP BY bill_type, billing_code, year, month
"""
