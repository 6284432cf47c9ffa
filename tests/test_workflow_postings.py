"""Workflow, postings and data-quality jobs checked against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_matches_sql, spark_rows
from tallyscope.plans import postings, quality, reconciliation, workflow
from tallyscope.plans.reports import AuditFrames


@pytest.fixture(scope="module")
def frames(tables):
    return AuditFrames(tables)


CASES = {
    "append_notes": (workflow.append_notes, workflow.APPEND_NOTES_SQL),
    "case_status": (workflow.case_status, workflow.CASE_STATUS_SQL),
    "anomaly_feed": (workflow.anomaly_feed, workflow.ANOMALY_FEED_SQL),
    "billing_feed": (workflow.billing_feed, workflow.BILLING_FEED_SQL),
    "billing_page": (lambda f: workflow.billing_page(f, 3, 50), workflow.BILLING_PAGE_SQL),
    "draft_notes": (workflow.draft_notes, workflow.DRAFT_NOTES_SQL),
    "purge_cycles": (lambda f: workflow.purge_cycles(f, 2024, 1), workflow.PURGE_CYCLES_SQL),
    "analyst_workload": (workflow.analyst_workload, workflow.ANALYST_WORKLOAD_SQL),
    "case_aging": (lambda f: workflow.case_aging(
        f, dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)), workflow.CASE_AGING_SQL),
    "case_resolution_summary": (workflow.case_resolution_summary,
                                workflow.CASE_RESOLUTION_SUMMARY_SQL),
    "posting_reconciliation": (lambda f: reconciliation.posting_reconciliation(f.tables),
                               reconciliation.POSTING_RECONCILIATION_SQL),
    "posting_duplicates": (lambda f: postings.posting_duplicates(f.tables.charge_postings),
                           postings.POSTING_DUPLICATES_SQL),
    "late_postings": (lambda f: postings.late_postings(f.tables.charge_postings),
                      postings.LATE_POSTINGS_SQL),
    "build_ladder": (lambda f: postings.build_ladder(f.tables.charge_postings),
                     postings.BUILD_LADDER_SQL),
    "score_posting_ladders": (lambda f: postings.score_posting_ladders(
        f.tables.charge_postings, f.thresholds), postings.SCORE_POSTING_LADDERS_SQL),
    "posting_ladder_cases": (lambda f: postings.posting_ladder_cases(
        f.tables.charge_postings, f.thresholds), postings.POSTING_LADDER_CASES_SQL),
    "junk_amount_cells": (lambda f: quality.junk_amount_cells(f.tables.cycle_rows),
                          quality.JUNK_AMOUNT_CELLS_SQL),
    "cycle_cell_check": (lambda f: quality.cycle_cell_check(f.tables.file_status(),
                                                            f.tables.cycle_rows),
                         quality.CYCLE_CELL_CHECK_SQL),
    "processing_log": (lambda f: quality.processing_log(f.tables.file_status()),
                       quality.PROCESSING_LOG_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, frames, duck):
    build, sql = CASES[name]
    assert_matches_sql(build(frames), duck, sql)


def test_approx_distinct_accounts_within_bounds(frames, duck):
    est = {r[:4]: r[4:] for r in spark_rows(
        postings.approx_distinct_accounts(frames.tables.charge_postings),
        ["bill_type", "billing_code", "year", "month", "postings", "accounts_est"])}
    exact = duck.sql(postings.APPROX_DISTINCT_ACCOUNTS_EXACT_SQL).fetchall()
    assert len(est) == len(exact)
    for bt, code, y, m, n_post, n_acc in exact:
        got_post, got_acc = est[(bt, code, y, m)]
        assert got_post == n_post
        bound = 1 if n_acc < 20 else 0.05 * n_acc
        assert abs(got_acc - n_acc) <= bound


def test_approx_amount_quantiles_rank_bounds(frames):
    q = postings.approx_amount_quantiles(frames.scored).collect()
    values = {}
    for r in frames.scored.filter("active IS NOT NULL").select("bill_type", "year", "month",
                                                              "active").collect():
        values.setdefault((r.bill_type, r.year, r.month), []).append(r.active)
    assert len(q) == len(values)
    for r in q:
        vals = sorted(values[(r.bill_type, r.year, r.month)])
        n = len(vals)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_accepted_notes_have_cases(frames):
    notes = workflow.append_notes(frames)
    assert notes.count() == frames.tables.analyst_notes.count()
    assert notes.filter("accepted AND reject_reason IS NOT NULL").count() == 0


def test_billing_positions_follow_a_plain_sort(tiny_tables, monkeypatch):
    monkeypatch.setattr(workflow, "BLOCK_ROWS", 7)
    rows = workflow.billing_feed(AuditFrames(tiny_tables)).select("position", "processed_at", *workflow.BILLING_ORDER).collect()
    expected = sorted(rows, key=lambda r: (-r.processed_at.timestamp(), *r[2:]))
    assert [r.position for r in expected] == list(range(1, len(rows) + 1))


def test_billing_pages_are_slices_of_the_feed(tiny_tables):
    frames = AuditFrames(tiny_tables)
    feed = workflow.billing_feed(frames).select("position", "bill_type", "billing_code", "row_no", "has_case").collect()
    feed = sorted(tuple(r) for r in feed)
    last = -(-len(feed) // 200)
    for page in (1, last // 2 + 1, last, last + 1):
        rows = workflow.billing_page(frames, page, 200).collect()
        expected = feed[(page - 1) * 200:page * 200]
        assert sorted((r.position, r.bill_type, r.billing_code, r.row_no, r.has_case) for r in rows) == expected
        assert {(r.total_rows, r.page_count, r.page_cases) for r in rows} == (
            {(len(feed), last, sum(r[-1] for r in expected))} if expected else set())


def test_estimated_accounts_take_memory_by_their_number(spark, capsys):
    accounts = [(1, 3000), (2, 7), (3, 0)]
    rows = [(10_000 * month + i, i if n else None, month) for month, n in accounts for i in range(max(n, 1))] * 2
    made_up = spark.createDataFrame(rows, "posting_id long, account_id long, month int").selectExpr(
        "*", "'WATER' AS bill_type", "'W1' AS billing_code", "2025 AS year")
    found = postings.approx_distinct_accounts(made_up)
    by_month = {r.month: (r.postings, r.accounts_est) for r in found.collect()}
    assert by_month[2] == (7, 7) and by_month[3] == (1, 0)
    assert by_month[1][0] == 3000 and abs(by_month[1][1] - 3000) <= 150
    # Registers of a fixed size for every group would be held in a plain hash aggregate.
    found.explain()
    assert "ObjectHashAggregate" in capsys.readouterr().out
