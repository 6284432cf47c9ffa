"""Score cycle workbooks as they land, with Structured Streaming.

The stream carries decoded sheet rows; each landed workbook's rows arrive
together (one or more files per workbook in the rows folder, picked up in
arrival order).  What has landed is keyed state of the stream, which Spark
keeps in RocksDB beside the checkpoint: for every cycle, the landing files
that carried the rows of each of its workbooks, and how many rows each held.
A batch only touches the state of cycles whose rows arrive in it, and hands on
the files of these cycles.  Then, in `foreachBatch`:

1. the current file of each of these cycles is chosen (latest arrival; an older
   file landing late changes nothing);
2. the cycle is rescored from that file's rows alone, read back from their
   landing files, which replaces its stored rows, registry entry and cases;
3. misnamed, lock and empty files of the listing are quarantined.

So a batch reads and writes the rows of its own cycles, however many others are
stored.  The z-score needs a whole cycle, and a cycle is one file, so no
watermark is needed.  A restart resumes from the state of the last complete
batch, and every store write goes to a new folder, so stopping at any point
gives the same stored rows as a batch backfill of the landed files.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tallyscope.operators.thresholds import Thresholds
from tallyscope.plans.backfill import score_and_store
from tallyscope.session import ensure_checkpoint_dir
from tallyscope.sinks.store import AuditStore
from tallyscope.sources.cycle_files import (CYCLE_KEY, REJECT_BAD_NAME, REJECT_NO_ROWS,
                                            file_status_from_counts, parse_cycle_name)

LANDED = "year int, month int, cycle_number int, file_path string, landing_file string, rows_read long"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LandedFiles(StatefulProcessor):
    """Keeps, for one cycle, which landing files carried its workbooks."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.parts = handle.getMapState("parts", "file_path string, landing_file string", "rows_read long")

    def handleInputRows(self, key, rows, timer_values) -> Iterator[Row]:
        for row in rows:
            part = (row.file_path, row.landing_file)
            before = self.parts.getValue(part)[0] if self.parts.containsKey(part) else 0
            self.parts.updateValue(part, (before + row.rows_read,))
        for (file_path, landing_file), (rows_read,) in self.parts.iterator():
            yield Row(year=key[0], month=key[1], cycle_number=key[2], file_path=file_path,
                      landing_file=landing_file, rows_read=rows_read)

    def close(self) -> None:
        pass


def _count_landed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by workbook and landing file, so that the state sees a row for each and not the rows."""
    counts: Counter = Counter()
    for batch in batches:
        counted = pa.table(batch).group_by(batch.schema.names).aggregate([([], "count_all")])
        for row in counted.to_pylist():
            counts[row["file_path"], row["landing_file"]] += row["count_all"]
    if counts:
        paths, landing = zip(*counts, strict=True)
        yield pa.record_batch({"file_path": pa.array(paths, pa.string()), "landing_file": pa.array(landing, pa.string()),
                               "rows_read": pa.array(counts.values(), pa.int64())})


def landed_files(rows_stream: DataFrame) -> DataFrame:
    """For every cycle that rows arrive for, all landing files of its workbooks so far."""
    tagged = rows_stream.select(F.col("source_file").alias("file_path"), F.col("_metadata.file_path").alias("landing_file"))
    counted = tagged.mapInArrow(_count_landed, "file_path string, landing_file string, rows_read long")
    named = parse_cycle_name(counted).filter("_well_formed")
    return (named.select(*CYCLE_KEY, "file_path", "landing_file", "rows_read").groupBy(*CYCLE_KEY)
            .transformWithState(LandedFiles(), LANDED, "Update", "None"))


def rows_of_landed_files(spark, schema, landed: DataFrame, files: DataFrame) -> DataFrame:
    """The landed rows of `files`, read back from the landing files that held
    them (a short list: those of the batch's cycles)."""
    parts = landed.join(F.broadcast(files.select("file_path")), "file_path", "left_semi")
    landing = sorted({r[0] for r in parts.select("landing_file").distinct().collect()})
    wanted = files.select(F.col("file_path").alias("source_file"))
    rows = spark.read.schema(schema).parquet(*landing).join(F.broadcast(wanted), "source_file", "left_semi")
    # A row may be delivered again.  That is rare, so the keys are counted first and only workbooks
    # with a repeated row are shuffled whole.
    key = ["source_file", "sheet_name", "row_no"]
    repeated = rows.groupBy(*key).count().filter("count > 1").select("source_file").distinct().checkpoint()
    if not repeated.take(1):
        return rows
    again = rows.join(F.broadcast(repeated), "source_file", "left_semi").dropDuplicates(key)
    return rows.join(F.broadcast(repeated), "source_file", "left_anti").unionByName(again)


def process_landed_batch(batch: DataFrame, batch_id: int, read_listing: Callable[[], DataFrame],
                         code_descriptions: DataFrame, store: AuditStore,
                         thresholds: Thresholds, schema) -> None:
    """Handle the landed files of one micro-batch's cycles (see the module notes)."""
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    landed = batch.checkpoint()  # evaluated once, as it updates the state
    counts = landed.groupBy(*CYCLE_KEY, "file_path").agg(F.sum("rows_read").alias("rows_read"))
    touched = landed.select(*CYCLE_KEY).distinct()
    stored = store.read_cycles("landed_files")  # one row per workbook
    known = counts if stored is None else counts.unionByName(stored.join(F.broadcast(touched), CYCLE_KEY, "left_anti"))
    status = file_status_from_counts(read_listing(), known.select("file_path", "rows_read")).checkpoint()
    current = (status.filter("is_current").join(F.broadcast(touched), CYCLE_KEY, "left_semi")
               .select("file_path", *CYCLE_KEY, "modified_at"))
    if current.take(1):
        rows = rows_of_landed_files(spark, schema, landed, current)
        score_and_store(rows, code_descriptions, store, current, thresholds, landed=counts)
    # The whole listing is judged again, so earlier rejects stay and each is there once.
    # A file without rows is rejected once a newer one has arrived.
    newest = status.filter("rows_read > 0").agg(F.max("modified_at")).first()[0]
    rejected = status.filter((F.col("reject_reason") == REJECT_BAD_NAME)
                             | (F.col("reject_reason") == REJECT_NO_ROWS) & (F.col("modified_at") <= F.lit(newest)))
    store.write_snapshot("stream_quarantine", rejected.select(
        "file_path", "file_name", "modified_at", "reject_reason"), version=batch_id + 1)


def start_cycle_scoring(rows_stream: DataFrame, read_listing: Callable[[], DataFrame],
                        code_descriptions: DataFrame,
                        store: AuditStore, checkpoint: str, thresholds: Thresholds,
                        available_now: bool = True) -> StreamingQuery:
    """Start the incremental scoring query over a file stream of decoded rows.

    `read_listing` reads the landing-folder listing (file_path, modified_at,
    ...) and is called for each batch, so files that land later are known;
    with `available_now` the query processes what has landed and stops.
    """
    schema = rows_stream.schema
    rows_stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = (landed_files(rows_stream).writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: process_landed_batch(
                  df, bid, read_listing, code_descriptions, store, thresholds, schema))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()
