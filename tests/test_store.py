"""Backfill, reload, notes and purge against a fresh store folder."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyscope.operators.thresholds import resolve_thresholds
from tallyscope.plans import backfill, registry
from tallyscope.plans.cases import build_anomaly_cases
from tallyscope.plans.reports import AuditFrames
from tallyscope.plans.scoring import SCORED_COLUMNS, score_cycles
from tallyscope.plans.workflow import append_notes, purge_cycles
from tallyscope.sinks.store import AuditStore


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def stored(spark, tiny_tables, tmp_path_factory):
    store = AuditStore(spark, str(tmp_path_factory.mktemp("store")))
    backfill.run_backfill(tiny_tables, store)
    return store


def test_backfill_stores_every_scored_row(stored, tiny_tables):
    assert _rows(stored.read_facts(), SCORED_COLUMNS) == _rows(score_cycles(tiny_tables),
                                                               SCORED_COLUMNS)


def test_registry_and_cases_match_batch(stored, tiny_tables):
    reg = registry.register_cycles(tiny_tables)
    assert _rows(stored.read_cycles("registry"), reg.columns) == _rows(reg, reg.columns)
    cases = build_anomaly_cases(tiny_tables)
    cols = ["year", "month", "cycle_number", "bill_type", "row_no", "severity", "description"]
    assert _rows(stored.read_cycles("cases"), cols) == _rows(cases, cols)


def test_rerun_and_reload_change_nothing(stored, tiny_tables):
    before = _rows(stored.read_facts(), SCORED_COLUMNS)
    cases_before = stored.read_cycles("cases").count()
    quarantined = [stored.read_appended(t).count() for t in ("quarantine_files", "quarantine_cells")]
    backfill.run_backfill(tiny_tables, stored)
    backfill.reload_corrected_cycles(tiny_tables, stored)
    backfill.reload_corrected_cycles(tiny_tables, stored)
    assert _rows(stored.read_facts(), SCORED_COLUMNS) == before
    assert stored.read_cycles("cases").count() == cases_before
    assert [stored.read_appended(t).count() for t in ("quarantine_files", "quarantine_cells")] == quarantined
    codes = registry.upsert_codes(tiny_tables)
    assert _rows(stored.read_snapshot("codes"), ["bill_type", "billing_code", "first_seen", "last_seen"]) == \
        _rows(codes, ["bill_type", "billing_code", "first_seen", "last_seen"])
    assert stored.read_cycles("registry").count() == \
        stored.read_facts().select("year", "month", "cycle_number").distinct().count()


def test_log_has_failed_and_completed_entries(stored):
    log = stored.read_appended("processing_log")
    statuses = {r.status for r in log.select("status").distinct().collect()}
    assert {"failed", "started", "completed"} <= statuses


def test_notes_are_appended_once(stored, tiny_tables):
    backfill.accept_notes(stored, tiny_tables.analyst_notes)
    backfill.accept_notes(stored, tiny_tables.analyst_notes)
    notes = stored.read_snapshot("notes")
    assert notes.count() == notes.select("note_id").distinct().count()
    expected = append_notes(AuditFrames(tiny_tables)).filter("accepted").count()
    assert notes.count() == expected


def test_purge_hides_cycles_and_detaches_notes(stored, tiny_tables):
    backfill.accept_notes(stored, tiny_tables.analyst_notes)
    month = stored.read_facts().filter("year = 2024 AND month = 1") \
        .select("year", "month", "cycle_number").distinct()
    backfill.purge_stored_cycles(stored, month)
    assert stored.read_facts().filter("year = 2024 AND month = 1").count() == 0
    assert stored.read_cycles("cases").filter("year = 2024 AND month = 1").count() == 0
    notes = stored.read_snapshot("notes")
    expected = purge_cycles(AuditFrames(tiny_tables), 2024, 1)
    cols = ["note_id", "year", "month", "cycle_number", "row_no", "note"]
    assert _rows(notes, cols) == _rows(expected, cols)
    # rescoring the month brings it back
    backfill.run_backfill(tiny_tables, stored)
    assert stored.read_facts().filter("year = 2024 AND month = 1").count() > 0


def test_reports_written_per_cycle(spark, tiny_tables, tmp_path):
    store = AuditStore(spark, str(tmp_path))
    cycles = backfill.score_newest_file(tiny_tables, store)
    assert cycles.count() == 1
    flagged = store.read_facts().filter(F.col("is_anomaly")).count()
    if flagged == 0:
        return
    folder = store.path("anomaly_reports")
    report = spark.read.option("header", True).csv(folder).drop("run")
    assert report.columns[-4] == "description"
    assert report.count() == flagged


def test_reports_of_backfill_have_descriptions_last(stored, tiny_tables, spark):
    cycles = stored.read_facts().select("year", "month", "cycle_number").distinct()
    out = backfill.write_anomaly_reports(tiny_tables, stored, cycles)
    report = spark.read.option("header", True).csv(out)
    assert report.columns[-4] == "description"
    assert report.count() == stored.read_facts().filter(F.col("is_anomaly")).count()
    files = report.select("year", "month", "cycle_number", F.input_file_name().alias("file")).distinct()
    assert files.count() == files.select("year", "month", "cycle_number").distinct().count()


def test_reports_from_store_equal_reports_from_tables(stored, tiny_tables):
    from tallyscope.plans import reports
    live = AuditFrames(tiny_tables)
    kept = AuditFrames.from_store(tiny_tables, stored)
    for build in (reports.cycle_stats, reports.monthly_summary, reports.severity_type_counts):
        a, b = build(kept), build(live)
        assert _rows(a, a.columns) == _rows(b, b.columns)


def test_exports_write_headers(stored, tiny_tables, spark, tmp_path):
    from tallyscope.sinks.exports import write_csv_exports, write_dashboard_json
    frames = AuditFrames(tiny_tables)
    write_csv_exports(frames, str(tmp_path / "csv"))
    latest = spark.read.option("header", True).csv(str(tmp_path / "csv" / "latest_rows"))
    assert latest.columns[0] == "position" and latest.count() == min(100, frames.scored.count())
    cycles = spark.read.option("header", True).csv(str(tmp_path / "csv" / "cycles"))
    assert cycles.count() == frames.registry.count()
    write_dashboard_json(frames, str(tmp_path / "json"), dt.datetime(2025, 8, 1))
    docs = spark.read.json(str(tmp_path / "json" / "section=kpis"))
    assert docs.count() == 1 and "total_revenue" in docs.columns


def test_quarantines_and_case_state(stored, tiny_tables):
    cells = stored.read_appended("quarantine_cells")
    assert cells is not None and cells.count() > 0
    assert stored.read_appended("rejected_rows").count() == 0
    backfill.store_case_state(stored, tiny_tables.case_updates)
    state = stored.read_snapshot("case_state")
    assert state.count() == stored.read_cycles("cases").count()
    backfill.quarantine_posting_copies(stored, tiny_tables.charge_postings)
    copies = stored.read_appended("quarantine_postings")
    total = tiny_tables.charge_postings.count()
    unique = tiny_tables.charge_postings.select("posting_id").distinct().count()
    assert copies.count() == total - unique


ROWS = ("source_file string, sheet_name string, row_no long, bill_type string, billing_code string, description string, "
        "months_ago_1 string, months_ago_2 string, months_ago_3 string, months_ago_4 string, months_ago_5 string, "
        "active_month string, year int, month int, cycle_number int")
FILES = ("file_path string, year int, month int, cycle_number int, modified_at timestamp, rows_read long, "
         "is_current boolean, reject_reason string")


def test_reloading_an_old_cycle_keeps_newer_descriptions(spark, tiny_tables, scratch):
    """The rows are made up."""
    store = AuditStore(spark, scratch)
    limits = resolve_thresholds(tiny_tables.rule_settings)

    def load(name, month, codes):
        rows = [(name, "SUB", i, "SUB", code, text, *["5.00"] * 6, 2025, month, 1) for i, (code, text) in enumerate(codes)]
        file = (name, 2025, month, 1, dt.datetime(2025, month, 9), len(rows), True, None)
        backfill.score_and_store(spark.createDataFrame(rows, ROWS), tiny_tables.code_descriptions, store,
                                 spark.createDataFrame([file], FILES), limits)
        return backfill.stored_codes(store, tiny_tables.code_descriptions)

    load("jan", 1, [("A", "old"), ("B", "gone")])
    load("feb", 2, [("A", "new")])
    codes = load("jan corrected", 1, [("A", "older")]).select("billing_code", "description", "first_seen", "last_seen").collect()
    assert [tuple(r) for r in codes] == [("A", "new", dt.date(2025, 1, 1), dt.date(2025, 2, 1))]


def test_a_cycle_that_cannot_be_scored_is_logged_as_failed(spark, tiny_tables, scratch, monkeypatch):
    def broken(*_):
        raise RuntimeError("no room left")

    monkeypatch.setattr(backfill, "score_rows", broken)
    store = AuditStore(spark, scratch)
    with pytest.raises(RuntimeError):
        backfill.score_newest_file(tiny_tables, store)
    log = store.read_appended("processing_log").select("status", "reason").collect()
    assert sorted(tuple(r) for r in log) == [("failed", "RuntimeError: no room left"), ("started", None)]
