"""Batch jobs that write: backfill every cycle, reload corrected cycles,
score the newest file, append validated notes and purge cycles.

Order of the backfill, so that a failure never leaves a registered cycle
without its rows:

1. quarantine rejected files and junk amount cells, log rejected files as
   failed and the chosen files as started;
2. write the scored rows of every chosen cycle's current file as a new load;
3. read the written rows back and add the cycles' registry rows, cases and code
   summaries to the load;
4. point these cycles at the load, which replaces all they had at once (the
   previous load stays on disk, unseen);
5. merge the code summaries of all cycles into the code dimension and record
   rows that resolve to no cycle or code;
6. log the processed files as completed, or as failed if a step broke off.

Running it again gives the same visible tables: every step writes a new
load or snapshot version rather than adding to the previous one, and
quarantine tables take only rows that they don't hold yet.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyscope.operators.lookups import description_lookup
from tallyscope.operators.rules import add_business_flag, add_threshold_terms
from tallyscope.operators.thresholds import Thresholds, resolve_thresholds
from tallyscope.plans.cases import CASE_COLUMNS, cases_from_terms, dashboard_facts
from tallyscope.plans.exports import cycle_export_rows
from tallyscope.plans.postings import posting_duplicates
from tallyscope.plans.quality import junk_amount_cells
from tallyscope.plans.registry import (REGISTRY_COLUMNS, code_cycles, codes_from_rows, cycle_counts,
                                       registry_from, unresolved_rows)
from tallyscope.plans.reports import REPORT_COLUMNS
from tallyscope.plans.scoring import (SCORED_COLUMNS, rows_of_files, score_rows)
from tallyscope.plans.workflow import (NOTE_COLUMNS, detach_purged_notes,
                                       latest_case_updates, state_of_cases, validate_notes)
from tallyscope.operators.lookups import attach_descriptions
from tallyscope.session import ensure_checkpoint_dir
from tallyscope.sinks.store import AuditStore, new_id
from tallyscope.sources.cycle_files import CYCLE_KEY
from tallyscope.sources.tables import BillingTables

FACT_COLUMNS = SCORED_COLUMNS + ["description", "active_money", "processed_at", "source_file"]


def _now():
    return F.current_timestamp()


def _log_rows(files: DataFrame, status: str, level: str, run: str) -> DataFrame:
    return files.select("file_path", *CYCLE_KEY, F.lit(status).alias("status"),
                        F.lit(level).alias("level"), F.col("reject_reason").alias("reason"),
                        "rows_read", F.col("is_current").alias("current"),
                        F.lit(run).alias("run"), _now().alias("logged_at"))


def score_and_store(cycle_rows: DataFrame, code_descriptions: DataFrame, store: AuditStore,
                    files: DataFrame, thresholds: Thresholds, landed: DataFrame | None = None) -> DataFrame:
    """Score the rows of `files` (one per cycle) and replace all that is stored
    for their cycles: rows, registry, cases and code summaries.  Returns the
    cycle keys that were written.

    `landed` (cycle key, file_path, rows_read) is kept with them, for a stream.
    """
    cycles = files.select(*CYCLE_KEY).distinct()
    load = new_id()
    scored = score_rows(rows_of_files(cycle_rows, files), thresholds).select(*FACT_COLUMNS)
    facts = store.write_facts(scored, load)
    store.write_load("registry", registry_from(files, cycle_counts(facts)).select(*REGISTRY_COLUMNS), load)
    terms = add_business_flag(add_threshold_terms(facts, thresholds))
    store.write_load("cases", cases_from_terms(terms).select(*CASE_COLUMNS), load)
    store.write_load("code_cycles", code_cycles(facts), load)
    if landed is not None:
        store.write_load("landed_files", landed, load)
    store.publish(load, cycles)
    return cycles


def stored_codes(store: AuditStore, code_descriptions: DataFrame) -> DataFrame:
    """The code dimension of all stored cycles, merged from their summaries."""
    return codes_from_rows(store.read_cycles("code_cycles"), description_lookup(code_descriptions))


def renew_codes(store: AuditStore, code_descriptions: DataFrame, cycles: DataFrame) -> None:
    """Write the code dimension anew, and set rows of `cycles` aside that resolve to no cycle or code."""
    store.write_snapshot("codes", stored_codes(store, code_descriptions))
    facts = store.read_facts().join(F.broadcast(cycles), CYCLE_KEY, "left_semi")
    unresolved = unresolved_rows(facts, store.read_cycles("registry"), store.read_snapshot("codes"))
    store.append_new("rejected_rows", unresolved.select(
        *SCORED_COLUMNS, "source_file", "reject_reason", _now().alias("rejected_at")),
        ["source_file", "bill_type", "row_no", "reject_reason"])


def score_and_log(tables: BillingTables, store: AuditStore, files: DataFrame,
                  thresholds: Thresholds, run: str) -> DataFrame:
    """`score_and_store`, with each file logged as started and, if the work breaks off, as failed."""
    store.append("processing_log", _log_rows(files, "started", "INFO", run))
    try:
        cycles = score_and_store(tables.cycle_rows, tables.code_descriptions, store, files, thresholds)
        renew_codes(store, tables.code_descriptions, cycles)
        return cycles
    except Exception as error:
        reason = f"{type(error).__name__}: {error}".splitlines()[0]
        failed = files.withColumn("reject_reason", F.lit(reason))
        store.append("processing_log", _log_rows(failed, "failed", "ERROR", run))
        raise


def run_backfill(tables: BillingTables, store: AuditStore, thresholds: Thresholds | None = None,
                 only_corrected: bool = False, run: str = "backfill") -> DataFrame:
    """Score and store every cycle from its current file (or, with
    `only_corrected`, the cycles that received a corrected file)."""
    t = thresholds or resolve_thresholds(tables.rule_settings)
    ensure_checkpoint_dir(tables.spark)
    status = tables.file_status().checkpoint()  # one row per file, read at every step below
    rejected = status.filter(~F.col("is_valid"))
    store.append_new("quarantine_files", rejected.select(
        "file_path", "file_name", "modified_at", "reject_reason",
        F.lit(run).alias("run"), _now().alias("quarantined_at")),
        ["file_path", "modified_at", "reject_reason"])
    store.append("processing_log", _log_rows(rejected, "failed", "ERROR", run))
    store.append_new("quarantine_cells", junk_amount_cells(tables.cycle_rows).select(
        "*", F.lit(run).alias("run"), _now().alias("quarantined_at")),
        ["source_file", "sheet_name", "row_no", "column_name"])

    current = status.filter(F.col("is_current"))
    if only_corrected:
        corrected = status.filter(F.col("is_valid") & F.col("is_correction")) \
            .select(*CYCLE_KEY).distinct()
        current = current.join(F.broadcast(corrected), CYCLE_KEY, "left_semi")
    chosen = current.select("file_path", *CYCLE_KEY, "modified_at", "rows_read", "is_current",
                            F.lit(None).cast("string").alias("reject_reason"))
    cycles = score_and_log(tables, store, chosen, t, run)
    if not only_corrected:
        store_settings(store, t)
    valid = status.filter(F.col("is_valid"))
    if only_corrected:
        valid = valid.join(F.broadcast(cycles), CYCLE_KEY, "left_semi")
    store.append("processing_log", _log_rows(valid, "completed", "INFO", run))
    return cycles


def store_settings(store: AuditStore, thresholds: Thresholds) -> None:
    """Remember the thresholds that all stored cycles are scored with."""
    text = json.dumps(asdict(thresholds), sort_keys=True)
    store.write_snapshot("settings", store.spark.createDataFrame([(text,)], "thresholds string"))


def catch_up(tables: BillingTables, store: AuditStore) -> DataFrame:
    """Bring the store up to date by scoring only what changed since the last run.

    Per cycle: its current file, the `reason` to score it ('new', 'settings' if
    any threshold is another one now, 'corrected' if another file was stored,
    else null), the rows stored before and the rows scored.  Without new input
    a second run scores nothing.
    """
    thresholds = resolve_thresholds(tables.rule_settings)
    ensure_checkpoint_dir(tables.spark)
    known = store.read_snapshot("settings")
    changed = known is None or known.first()["thresholds"] != json.dumps(asdict(thresholds), sort_keys=True)
    registry = store.read_cycles("registry")
    current = tables.file_status().filter("is_current").select(
        "file_path", *CYCLE_KEY, "modified_at", "rows_read", "is_current", F.lit(None).cast("string").alias("reject_reason"))
    if registry is None:
        plan = current.withColumns({"_stored": F.lit(None).cast("string"), "stored_rows": F.lit(0).cast("long")})
    else:
        stored = registry.select(*CYCLE_KEY, F.col("file_path").alias("_stored"), F.col("total_records").alias("stored_rows"))
        plan = current.join(stored, CYCLE_KEY, "left").fillna(0, ["stored_rows"])
    reason = (F.when(F.col("_stored").isNull(), "new").when(F.lit(changed), "settings")
              .when(F.col("_stored") != F.col("file_path"), "corrected"))
    plan = plan.withColumn("reason", reason).checkpoint()  # before the registry changes
    chosen = plan.filter(F.col("reason").isNotNull()).drop("_stored", "stored_rows", "reason")
    if chosen.take(1):
        score_and_log(tables, store, chosen, thresholds, "catch_up")
        store.append("processing_log", _log_rows(chosen, "completed", "INFO", "catch_up"))
    if changed:
        store_settings(store, thresholds)
    return plan.select(*CYCLE_KEY, "file_path", "reason", "stored_rows",
                       F.when(F.col("reason").isNotNull(), F.col("rows_read")).otherwise(0).cast("long").alias("scored_rows"))


def reload_corrected_cycles(tables: BillingTables, store: AuditStore,
                            thresholds: Thresholds | None = None) -> DataFrame:
    """Rescore the cycles that received a corrected workbook; idempotent."""
    return run_backfill(tables, store, thresholds, only_corrected=True, run="reload")


def score_newest_file(tables: BillingTables, store: AuditStore,
                      thresholds: Thresholds | None = None) -> DataFrame:
    """Score the newest landed valid file alone, store it and write its report."""
    t = thresholds or resolve_thresholds(tables.rule_settings)
    ensure_checkpoint_dir(tables.spark)
    status = tables.file_status().filter("is_valid").checkpoint()
    newest = status.orderBy(F.col("modified_at").desc(), F.col("file_path").desc()).limit(1)
    if not newest.take(1):
        raise ValueError("no valid cycle workbook has landed")
    chosen = newest.select("file_path", *CYCLE_KEY, "modified_at", "rows_read", "is_current",
                           F.lit(None).cast("string").alias("reject_reason"))
    cycles = score_and_log(tables, store, chosen, t, "latest")
    write_anomaly_reports(tables, store, cycles)
    store.append("processing_log", _log_rows(chosen, "completed", "INFO", "latest"))
    return cycles


def write_anomaly_reports(tables: BillingTables, store: AuditStore, cycles: DataFrame,
                          fmt: str = "csv") -> str:
    """One report file per cycle (in a partition folder per cycle, under a new
    run folder that is returned) of its flagged rows with descriptions,
    description last."""
    facts = store.read_facts().join(F.broadcast(cycles), CYCLE_KEY, "left_semi")
    flagged = facts.filter(F.col("is_anomaly"))
    report = attach_descriptions(flagged, description_lookup(tables.code_descriptions)) \
        .select(*REPORT_COLUMNS)
    out = f"{store.path('anomaly_reports')}/run={new_id()}"
    # All flagged rows of a cycle go to one task, as its report is one file.
    writer = report.repartition(*CYCLE_KEY).write.mode("errorifexists").partitionBy(*CYCLE_KEY)
    if fmt == "csv":
        writer.option("header", True).csv(out)
    else:
        writer.parquet(out)
    return out


def write_cycle_exports(store: AuditStore, out: str) -> None:
    """All rows and flagged rows of every stored cycle, one folder per cycle
    and sheet, as CSV with headers, into the new folder `out`."""
    rows = cycle_export_rows(store.read_facts())
    (rows.write.mode("errorifexists").option("header", True)
     .partitionBy(*CYCLE_KEY, "sheet").csv(out))


def write_dashboard_facts(tables: BillingTables, out: str) -> None:
    """The dashboard's fact table, flagged rows and all others, into the new folder `out` by cycle."""
    dashboard_facts(tables).write.mode("errorifexists").partitionBy(*CYCLE_KEY).parquet(out)


def accept_notes(store: AuditStore, notes: DataFrame) -> None:
    """Validate submitted notes against the stored cases; append accepted
    notes (never a note_id twice) and write the rejects with their reason."""
    cases = store.read_cycles("cases")
    checked = validate_notes(notes, cases)
    previous = store.read_snapshot("notes")
    accepted = checked.filter("accepted").select(*NOTE_COLUMNS)
    if previous is not None:
        accepted = previous.unionByName(accepted.join(previous.select("note_id"), "note_id",
                                                      "left_anti"))
    store.write_snapshot("notes", accepted.dropDuplicates(["note_id"]))
    store.append_new("rejected_notes", checked.filter(~F.col("accepted")), ["note_id", "reject_reason"])


def store_case_state(store: AuditStore, updates: DataFrame) -> None:
    """Write the current workflow state of every stored case as a new
    snapshot, from the status updates received so far."""
    cases = store.read_cycles("cases")
    store.write_snapshot("case_state", state_of_cases(cases, latest_case_updates(updates)))


def quarantine_posting_copies(store: AuditStore, postings: DataFrame) -> None:
    """Append the extra copies of re-sent postings (all but one per id) to a
    quarantine table, numbered from 2."""
    extra = posting_duplicates(postings).withColumn(
        "copy_no", F.explode(F.sequence(F.lit(2), F.col("copies").cast("int"))))
    store.append_new("quarantine_postings", extra.select("*", _now().alias("quarantined_at")),
                     ["posting_id", "copy_no"])


def purge_stored_cycles(store: AuditStore, cycles: DataFrame) -> None:
    """Remove the chosen cycles' scored rows, cases and registry rows, and
    detach the notes that pointed at them."""
    store.purge_cycles(cycles)
    notes = store.read_snapshot("notes")
    if notes is not None:
        store.write_snapshot("notes", detach_purged_notes(notes, cycles))
