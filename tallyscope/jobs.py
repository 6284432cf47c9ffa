"""Ready-to-run jobs: each takes a Spark session and the folder holding the
landed tables, and returns the job's result as a lazy DataFrame.

Parameters that a report needs (a code, a cycle, a reference time, a page)
are keyword arguments with the values a default dashboard uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyscope.operators.lookups import description_conflicts as _description_conflicts
from tallyscope.operators.lookups import description_lookup as _description_lookup
from tallyscope.operators.thresholds import invalid_settings as _invalid_settings
from tallyscope.operators.thresholds import resolve_thresholds
from tallyscope.operators.thresholds import threshold_config as _threshold_config
from tallyscope.plans import (cases, postings, quality, reconciliation, registry, reports, research, scoring,
                              workflow)
from tallyscope.plans.exports import cycle_export_rows, dashboard_documents
from tallyscope.plans.reports import AuditFrames
from tallyscope.sources.tables import billing_tables

DASHBOARD_AS_OF = dt.datetime(2025, 8, 1)


def _frames(spark: SparkSession, root: str) -> AuditFrames:
    return AuditFrames(billing_tables(spark, root))


# Scoring -------------------------------------------------------------------

def score_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Every cycle scored from its current workbook."""
    return scoring.score_cycles(billing_tables(spark, root))


def score_latest_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Only the newest landed workbook, scored on its own."""
    return scoring.score_latest_cycle(billing_tables(spark, root))


def reload_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Cycles that received a corrected workbook, scored from the latest file."""
    return scoring.reload_cycles(billing_tables(spark, root))


def cycle_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Landed files with their parsed cycle, validity and currency."""
    return billing_tables(spark, root).file_status().select(
        "file_path", "file_name", "year", "month", "cycle_number", "is_valid", "is_current",
        "reject_reason")


def threshold_config(spark: SparkSession, root: str) -> DataFrame:
    """Effective thresholds per bill type."""
    return _threshold_config(billing_tables(spark, root).rule_settings)


def invalid_settings(spark: SparkSession, root: str) -> DataFrame:
    """Settings rows that cannot be used."""
    return _invalid_settings(billing_tables(spark, root).rule_settings)


def description_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The clean SEC and ACR description lookup."""
    return _description_lookup(billing_tables(spark, root).code_descriptions)


def description_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Lookup codes with more than one description."""
    return _description_conflicts(billing_tables(spark, root).code_descriptions)


def junk_amount_cells(spark: SparkSession, root: str) -> DataFrame:
    """Amount cells present but not numbers."""
    return quality.junk_amount_cells(billing_tables(spark, root).cycle_rows)


def cycle_cell_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose cycle cells disagree with their file name."""
    t = billing_tables(spark, root)
    return quality.cycle_cell_check(t.file_status(), t.cycle_rows)


def processing_log(spark: SparkSession, root: str) -> DataFrame:
    """One audit entry per landed file."""
    return quality.processing_log(billing_tables(spark, root).file_status())


# Rule sets and cases -----------------------------------------------------------

def flag_business(spark: SparkSession, root: str) -> DataFrame:
    """Threshold rule and documented business rule flags of every scored row: a limit breach, a
    new code, a fall to zero after non-zero history, or a 'Grand Total' row."""
    return cases.flag_business(billing_tables(spark, root))


def rule_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The statistical, threshold and business rule sets side by side on every scored row,
    never blended."""
    return cases.rule_set_comparison(billing_tables(spark, root))


def rule_agreement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle: rows flagged by each rule set, by all three, by none and by the statistical
    rule alone."""
    return cases.rule_agreement_summary(billing_tables(spark, root))


def alarm_bands(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month alarm weight of every row and its colour band (gray unless the
    threshold rule flags it)."""
    return cases.alarm_bands(billing_tables(spark, root))


def build_anomaly_cases(spark: SparkSession, root: str) -> DataFrame:
    """One case per row breaching its bill type's limits, with score, severity, reason and the
    fields of a newly opened case."""
    return cases.build_anomaly_cases(billing_tables(spark, root))


# Registry and dimensions -------------------------------------------------------

def register_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The cycle registry: label, dates, current file and stored counts of every cycle with a
    valid file."""
    return registry.register_cycles(billing_tables(spark, root))


def upsert_codes(spark: SparkSession, root: str) -> DataFrame:
    """The billing code dimension keyed by (bill_type, billing_code): description, first and
    last billing month seen."""
    return registry.upsert_codes(billing_tables(spark, root))


def default_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """A readable label for every code: its bill type's name and the code."""
    return registry.default_code_labels(registry.upsert_codes(billing_tables(spark, root)))


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every scored row with its registered cycle label and code dimension entry."""
    return registry.resolve_keys_job(billing_tables(spark, root))


# Reports --------------------------------------------------------------------------

def anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """The analyst report: statistically flagged rows of each cycle with their code
    descriptions, description last."""
    return reports.anomaly_report(_frames(spark, root))


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """The analyst report for reviewers: amounts as dollars, ratios as percentages."""
    return reports.format_report(_frames(spark, root))


def cycle_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle: rows, flagged rows, distinct codes and distinct bill types."""
    return reports.cycle_stats(_frames(spark, root))


def anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle and bill type: flagged rows with their mean signed change and mean percent
    change."""
    return reports.anomaly_summary(_frames(spark, root))


def cycle_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every registered cycle's header with its per-bill-type anomaly figures as a list."""
    return reports.cycle_summary(_frames(spark, root))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Registered cycles rolled up by billing month: cycles, records and anomalies."""
    return reports.monthly_summary(_frames(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row: scored rows, distinct codes, distinct bill types and the size of the code
    dimension."""
    return reports.dataset_overview(_frames(spark, root))


def code_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per code: first and last billing month, occurrences and statistically flagged
    occurrences."""
    return reports.code_lifetime_stats(_frames(spark, root))


def description_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per SEC and ACR: codes seen, codes the lookup describes, and rows whose
    code has no description."""
    return reports.description_coverage(_frames(spark, root))


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Each month's billed total per bill type beside the same month a year earlier."""
    return reports.year_over_year(_frames(spark, root))


def distinct_months(spark: SparkSession, root: str) -> DataFrame:
    """The billing months present, keyed 'YYYY-MM' and labelled for a month picker."""
    return reports.distinct_months(_frames(spark, root))


def filter_billing(spark: SparkSession, root: str, cycle_number: int | None = None,
                   billing_month: str | None = "2025-02", bill_type: str | None = "ACR") -> DataFrame:
    """Scored rows matching every given filter: cycle number, billing month 'YYYY-MM' and bill
    type."""
    return reports.filter_billing(_frames(spark, root), cycle_number,
                                  billing_month, bill_type)


def sample_cycles(spark: SparkSession, root: str, n: int = 2, seed: int = 7) -> DataFrame:
    """Every scored row of n cycles picked by a seeded hash, for analyst review; fails when
    fewer exist."""
    return reports.sample_cycles(_frames(spark, root), n, seed)


def recent_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recently processed statistically flagged rows."""
    return reports.recent_anomalies(_frames(spark, root))


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The latest hundred scored rows, as exported to the sample CSV."""
    return reports.latest_scored_rows(_frames(spark, root))


def code_history(spark: SparkSession, root: str, code: str = "SEC0000007") -> DataFrame:
    """Every scored row of one billing code in any bill type, newest processed cycle first."""
    return reports.code_history(_frames(spark, root), code)


def cycle_detail(spark: SparkSession, root: str, year: int = 2024, month: int = 2,
                 cycle_number: int = 30) -> DataFrame:
    """Every scored row of one cycle with its code description, ordered by bill type and code."""
    return reports.cycle_detail(_frames(spark, root), year, month, cycle_number)


def processing_history(spark: SparkSession, root: str) -> DataFrame:
    """All registered cycles, newest processed first."""
    return reports.processing_history(_frames(spark, root))


def recent_cycles(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Cycles processed in the six months up to `as_of`, with case and row counts, newest
    first."""
    return reports.recent_cycles(_frames(spark, root), as_of)


def monthly_totals(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Total active amount per billing month and bill type over the recently processed cycles."""
    return reports.monthly_totals(_frames(spark, root), as_of)


def monthly_pivot(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """The latest six billing months of the recent totals, one column per bill type."""
    return reports.monthly_pivot(_frames(spark, root), as_of)


def kpis(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Headline figures: total billed amount, cases, critical cases and recently processed
    cycles."""
    return reports.kpis(_frames(spark, root), as_of)


def severity_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Case counts per (severity, anomaly type), per severity and per type."""
    return reports.severity_type_counts(_frames(spark, root))


def anomalies_by_bill_type(spark: SparkSession, root: str) -> DataFrame:
    """Case counts for the four bill types, zero where a type has none."""
    return reports.anomalies_by_bill_type(_frames(spark, root))


def top_anomaly_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten billing codes with the most cases."""
    return reports.top_anomaly_codes(_frames(spark, root))


def recurring_anomaly_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes with cases in at least three consecutive billing months, with their longest run."""
    return reports.recurring_anomaly_codes(_frames(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of active amounts per bill type and billing
    month."""
    return postings.approx_amount_quantiles(_frames(spark, root).scored)


# Workflow --------------------------------------------------------------------------

def append_notes(spark: SparkSession, root: str) -> DataFrame:
    """Every submitted analyst note, accepted or rejected with a reason (missing field, unknown
    case)."""
    return workflow.append_notes(_frames(spark, root))


def case_status(spark: SparkSession, root: str) -> DataFrame:
    """Current workflow state of every case from its latest valid status update."""
    return workflow.case_status(_frames(spark, root))


def anomaly_feed(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard case feed: every case with cycle, amounts, state and accepted notes,
    numbered newest first."""
    return workflow.anomaly_feed(_frames(spark, root))


def billing_feed(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard billing table: every scored row with cycle, optional case and its notes,
    numbered newest first."""
    return workflow.billing_feed(_frames(spark, root))


def billing_page(spark: SparkSession, root: str, page: int = 3, size: int = 50) -> DataFrame:
    """One page of the billing table with the table's size, page count and cases on the page."""
    return workflow.billing_page(_frames(spark, root), page, size)


def draft_notes(spark: SparkSession, root: str, analyst_name: str = "Draft") -> DataFrame:
    """A templated first note for the five highest-scoring cases."""
    return workflow.draft_notes(_frames(spark, root), analyst_name)


def purge_cycles(spark: SparkSession, root: str, year: int = 2024, month: int = 1) -> DataFrame:
    """Accepted notes after purging every cycle of a billing month: links to purged cycles are
    nulled."""
    return workflow.purge_cycles(_frames(spark, root), year, month)


def posting_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per code and billing month: billed against booked amounts, and the cycles that disagree."""
    return reconciliation.posting_reconciliation(billing_tables(spark, root))


def case_aging(spark: SparkSession, root: str, as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Cases still open or under investigation at `as_of`, with days since
    their cycle was processed and since their last status update."""
    moment = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    return workflow.case_aging(_frames(spark, root), moment)


def analyst_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per assignee (unassigned as its own group): open, closed and researched cases."""
    return workflow.analyst_workload(_frames(spark, root))


def case_resolution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per bill type: cases by current status and the false-positive share of closed cases."""
    return workflow.case_resolution_summary(_frames(spark, root))


# Analyses ---------------------------------------------------------------------------

def dashboard_facts(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's fact table: every billing row with guarded ratios, threshold flag, score and reason."""
    return cases.dashboard_facts(billing_tables(spark, root))


def code_trends(spark: SparkSession, root: str) -> DataFrame:
    """How fast each code's billed amount grows or shrinks over the billing months."""
    return research.code_trends(_frames(spark, root))


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Rows that corrected workbooks added, removed or changed, with the anomaly flags before and after."""
    return research.correction_impact(billing_tables(spark, root))


def threshold_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Cases under lower and higher limits, and the confirmed and dismissed cases each would keep."""
    return research.threshold_backtest(_frames(spark, root))


def research_file(spark: SparkSession, root: str) -> DataFrame:
    """Every open case with its code's description and how earlier cases of the code ended."""
    return research.research_file(_frames(spark, root))


def posting_anomaly_drivers(spark: SparkSession, root: str) -> DataFrame:
    """The five accounts behind most of the change of every flagged code and month."""
    t = billing_tables(spark, root)
    return postings.posting_anomaly_drivers(t.charge_postings, resolve_thresholds(t.rule_settings))


# Postings --------------------------------------------------------------------------

def posting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Postings that arrived more than once, with their number of copies."""
    return postings.posting_duplicates(billing_tables(spark, root).charge_postings)


def late_postings(spark: SparkSession, root: str) -> DataFrame:
    """Postings posted after their billing month had closed, with the whole days late."""
    return postings.late_postings(billing_tables(spark, root).charge_postings)


def build_ladder(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ladder rows from postings: a code's month total beside its five previous months."""
    return postings.build_ladder(billing_tables(spark, root).charge_postings)


def score_posting_ladders(spark: SparkSession, root: str) -> DataFrame:
    """Posting ladders scored with the statistical rule, each billing month one population."""
    t = billing_tables(spark, root)
    return postings.score_posting_ladders(t.charge_postings, resolve_thresholds(t.rule_settings))


def posting_ladder_cases(spark: SparkSession, root: str) -> DataFrame:
    """The threshold rule on posting ladders, with raw score and severity of each flagged code-
    month."""
    t = billing_tables(spark, root)
    return postings.posting_ladder_cases(t.charge_postings, resolve_thresholds(t.rule_settings))


def approx_distinct_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct postings and an estimate of distinct accounts per code and billing month."""
    return postings.approx_distinct_accounts(billing_tables(spark, root).charge_postings)


# Exports ---------------------------------------------------------------------------

def cycle_exports(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the per-cycle export: every row on 'All_Data', flagged rows
    again on 'Anomalies'."""
    return cycle_export_rows(_frames(spark, root).scored)


def dashboard_json(spark: SparkSession, root: str,
                   as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """The dashboard's data as JSON documents, one per row, by section."""
    return dashboard_documents(_frames(spark, root), as_of)

