"""Trends, corrections, other thresholds, research file and drivers against SQL or a plain recount."""

from __future__ import annotations

from collections import defaultdict

import pytest

from compare import assert_matches_sql
from tallyscope.operators.thresholds import resolve_thresholds
from tallyscope.plans import cases, postings, research
from tallyscope.plans.backfill import write_dashboard_facts
from tallyscope.plans.reports import AuditFrames
from tallyscope.plans.scoring import score_cycles
from tallyscope.sources.tables import billing_tables, table_path

CASES = {
    "code_trends": (research.code_trends, research.CODE_TRENDS_SQL),
    "dashboard_facts": (lambda f: cases.dashboard_facts(f.tables), cases.DASHBOARD_FACTS_SQL),
    "research_file": (research.research_file, research.RESEARCH_FILE_SQL),
    "threshold_backtest": (research.threshold_backtest, research.THRESHOLD_BACKTEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, tables, duck):
    build, sql = CASES[name]
    assert_matches_sql(build(AuditFrames(tables)), duck, sql)


def test_dashboard_facts_are_written_whole(spark, tiny_tables, scratch):
    write_dashboard_facts(tiny_tables, f"{scratch}/facts")
    written = spark.read.parquet(f"{scratch}/facts")
    built = cases.dashboard_facts(tiny_tables)
    assert written.count() == built.count() > built.filter("is_anomaly").count()
    assert set(written.columns) == set(built.columns)


def test_correction_impact_compares_scores_with_and_without_the_newest_files(spark, tiny_tables, scratch):
    files = tiny_tables.file_status().collect()
    valid = defaultdict(list)
    for f in files:
        if f.is_valid:
            valid[f.year, f.month, f.cycle_number].append(f)
    replaced = {cycle for cycle, own in valid.items() if len(own) > 1}
    newest = [f.file_path for cycle in replaced for f in valid[cycle] if f.is_current]
    for name in ("cycle_rows", "rule_settings"):
        tiny_tables.table(name).write.parquet(table_path(scratch, name))
    tiny_tables.cycle_files.where(~tiny_tables.cycle_files.file_path.isin(newest)).write.parquet(table_path(scratch, "cycle_files"))

    def rows(tables):
        return {(r.year, r.month, r.cycle_number, r.bill_type, r.row_no): r for r in score_cycles(tables).collect()
                if (r.year, r.month, r.cycle_number) in replaced}

    new, old = rows(tiny_tables), rows(billing_tables(spark, scratch))
    compared = ("billing_code", "h1", "h2", "h3", "h4", "h5", "active", "is_anomaly")
    expected = set()
    for key in new.keys() | old.keys():
        a, b = old.get(key), new.get(key)
        if a and b and all(a[c] == b[c] for c in compared):
            continue
        expected.add((*key, "changed" if a and b else "added" if b else "removed", a and a.active, b and b.active,
                      a and a.is_anomaly, b and b.is_anomaly))
    found = research.correction_impact(tiny_tables).select(
        "year", "month", "cycle_number", "bill_type", "row_no", "change", "old_active", "new_active", "old_anomaly", "new_anomaly")
    assert expected and {tuple(r) for r in found.collect()} == expected


def test_drivers_equal_a_plain_recount(tiny_tables):
    limits = resolve_thresholds(tiny_tables.rule_settings)
    amounts = defaultdict(lambda: defaultdict(int))
    for p in {r.posting_id: r for r in tiny_tables.charge_postings.collect()}.values():
        amounts[p.bill_type, p.billing_code][p.year * 12 + p.month, p.account_id] += p.amount
    expected = set()
    for a in postings.score_posting_ladders(tiny_tables.charge_postings, limits).filter("is_anomaly").collect():
        own, at = amounts[a.bill_type, a.billing_code], a.year * 12 + a.month
        n = len({m for m, _ in own if at - 5 <= m < at}) or 1
        moved = []
        for account in {who for m, who in own if at - 5 <= m <= at}:
            now = own.get((at, account), 0)
            before = sum(own.get((m, account), 0) for m in range(at - 5, at))
            moved.append((-abs(now * n - before), account is None, account or 0, account, now, before))
        for position, (*_, account, now, before) in enumerate(sorted(moved, key=lambda x: x[:3])[:5], 1):
            expected.add((a.bill_type, a.billing_code, a.year, a.month, position, account, now, before))
    found = postings.posting_anomaly_drivers(tiny_tables.charge_postings, limits).drop("contribution").collect()
    assert expected and {tuple(r) for r in found} == expected


def test_drivers_are_summed_by_more_tasks_for_more_postings(tiny_tables, capsys):
    limits = resolve_thresholds(tiny_tables.rule_settings)
    tasks = -(-tiny_tables.charge_postings.count() // 50)
    assert tasks > 8
    found = postings.posting_anomaly_drivers(tiny_tables.charge_postings, limits, per_task=50)
    found.explain()
    assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert set(found.collect()) == set(postings.posting_anomaly_drivers(tiny_tables.charge_postings, limits).collect())
