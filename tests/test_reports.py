"""Reports, registry, code dimension and rule sets checked against DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_matches_sql
from tallyscope.operators.lookups import (DESCRIPTION_CONFLICTS_SQL, DESCRIPTION_LOOKUP_SQL,
                                          description_conflicts, description_lookup)
from tallyscope.plans import cases, registry, reports
from tallyscope.plans.reports import AuditFrames

AS_OF = dt.datetime(2025, 8, 1)


@pytest.fixture(scope="module")
def frames(tables):
    return AuditFrames(tables)


CASES = {
    "flag_business": (lambda f: cases.flag_business(f.tables), cases.FLAG_BUSINESS_SQL),
    "rule_set_comparison": (lambda f: cases.rule_set_comparison(f.tables),
                            cases.RULE_SET_COMPARISON_SQL),
    "rule_agreement_summary": (lambda f: cases.rule_agreement_summary(f.tables),
                               cases.RULE_AGREEMENT_SUMMARY_SQL),
    "alarm_bands": (lambda f: cases.alarm_bands(f.tables), cases.ALARM_BANDS_SQL),
    "build_anomaly_cases": (lambda f: f.cases, cases.BUILD_ANOMALY_CASES_SQL),
    "register_cycles": (lambda f: f.registry, registry.REGISTER_CYCLES_SQL),
    "upsert_codes": (lambda f: registry.upsert_codes(f.tables), registry.UPSERT_CODES_SQL),
    "default_code_labels": (lambda f: registry.default_code_labels(registry.upsert_codes(f.tables)),
                            registry.DEFAULT_CODE_LABELS_SQL),
    "resolve_keys": (lambda f: registry.resolve_keys_job(f.tables), registry.RESOLVE_KEYS_SQL),
    "anomaly_report": (reports.anomaly_report, reports.ANOMALY_REPORT_SQL),
    "format_report": (reports.format_report, reports.FORMAT_REPORT_SQL),
    "cycle_stats": (reports.cycle_stats, reports.CYCLE_STATS_SQL),
    "anomaly_summary": (reports.anomaly_summary, reports.ANOMALY_SUMMARY_SQL),
    "cycle_summary": (reports.cycle_summary, reports.CYCLE_SUMMARY_SQL),
    "monthly_summary": (reports.monthly_summary, reports.MONTHLY_SUMMARY_SQL),
    "dataset_overview": (reports.dataset_overview, reports.DATASET_OVERVIEW_SQL),
    "code_lifetime_stats": (reports.code_lifetime_stats, reports.CODE_LIFETIME_STATS_SQL),
    "year_over_year": (reports.year_over_year, reports.YEAR_OVER_YEAR_SQL),
    "description_coverage": (reports.description_coverage, reports.DESCRIPTION_COVERAGE_SQL),
    "distinct_months": (reports.distinct_months, reports.DISTINCT_MONTHS_SQL),
    "filter_billing": (lambda f: reports.filter_billing(f, None, "2025-02", "ACR"),
                       reports.FILTER_BILLING_SQL),
    "recent_anomalies": (reports.recent_anomalies, reports.RECENT_ANOMALIES_SQL),
    "csv_export": (reports.latest_scored_rows, reports.CSV_EXPORT_SQL),
    "code_history": (lambda f: reports.code_history(f, "SEC0000007"), reports.CODE_HISTORY_SQL),
    "cycle_detail": (lambda f: reports.cycle_detail(f, 2024, 2, 30), reports.CYCLE_DETAIL_SQL),
    "processing_history": (reports.processing_history, reports.PROCESSING_HISTORY_SQL),
    "recent_cycles": (lambda f: reports.recent_cycles(f, AS_OF), reports.RECENT_CYCLES_SQL),
    "monthly_totals": (lambda f: reports.monthly_totals(f, AS_OF), reports.MONTHLY_TOTALS_SQL),
    "monthly_pivot": (lambda f: reports.monthly_pivot(f, AS_OF), reports.MONTHLY_PIVOT_SQL),
    "kpis": (lambda f: reports.kpis(f, AS_OF), reports.KPIS_SQL),
    "severity_type_counts": (reports.severity_type_counts, reports.SEVERITY_TYPE_COUNTS_SQL),
    "anomalies_by_bill_type": (reports.anomalies_by_bill_type,
                               reports.ANOMALIES_BY_BILL_TYPE_SQL),
    "top_anomaly_codes": (reports.top_anomaly_codes, reports.TOP_ANOMALY_CODES_SQL),
    "recurring_anomaly_codes": (reports.recurring_anomaly_codes,
                                reports.RECURRING_ANOMALY_CODES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(name, frames, duck):
    build, sql = CASES[name]
    assert_matches_sql(build(frames), duck, sql)


def test_description_lookup_matches_sql(tables, duck):
    assert_matches_sql(description_lookup(tables.code_descriptions), duck, DESCRIPTION_LOOKUP_SQL)


def test_description_conflicts_matches_sql(tables, duck):
    assert_matches_sql(description_conflicts(tables.code_descriptions), duck,
                       DESCRIPTION_CONFLICTS_SQL)


def test_months_before_clips_to_month_end():
    assert reports.months_before(dt.datetime(2025, 8, 31, 5), 6) == dt.datetime(2025, 2, 28, 5)
    assert reports.months_before(dt.datetime(2025, 1, 15), 1) == dt.datetime(2024, 12, 15)


def test_sample_cycles_picks_whole_cycles(frames):
    rows = reports.sample_cycles(frames, 2)
    picked = rows.select("year", "month", "cycle_number").distinct().collect()
    assert len(picked) == 2
    again = reports.sample_cycles(frames, 2).select("year", "month", "cycle_number") \
        .distinct().collect()
    assert sorted(picked) == sorted(again)
    total = frames.scored.join(rows.select("year", "month", "cycle_number").distinct(),
                               ["year", "month", "cycle_number"]).count()
    assert rows.count() == total


def test_sample_cycles_fails_when_too_few(frames):
    with pytest.raises(ValueError):
        reports.sample_cycles(frames, 10_000)
