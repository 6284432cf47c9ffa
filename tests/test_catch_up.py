"""Catch-up runs score what changed and nothing else.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from tallyscope.plans import backfill
from tallyscope.plans.cases import build_anomaly_cases
from tallyscope.plans.scoring import SCORED_COLUMNS, score_cycles
from tallyscope.sinks.store import AuditStore
from tallyscope.sources.tables import BillingTables

ROW = ("source_file string, sheet_name string, row_no long, year int, month int, cycle_number int, bill_type string, "
       "billing_code string, months_ago_1 string, months_ago_2 string, months_ago_3 string, months_ago_4 string, "
       "months_ago_5 string, active_month string, description string")


def tables_of(spark, files, settings=()):
    """Tables with a workbook of three rows per (name, day it landed, amount)."""
    tables = BillingTables(spark, "")
    rows = [(name, "s", i, None, None, None, "SUB", f"SUB{i}", *["100.00"] * 5, amount, None)
            for name, _, amount in files for i in range(3)]
    tables._read = {
        "cycle_files": spark.createDataFrame([(n, dt.datetime(2025, 3, day), 1) for n, day, _ in files], "file_path string, modified_at timestamp, size_bytes long"),
        "cycle_rows": spark.createDataFrame(rows, ROW),
        "code_descriptions": spark.createDataFrame([], "billing_code string, bill_type string, description string, lookup_file string"),
        "rule_settings": spark.createDataFrame([(*s, None, dt.datetime(2025, 1, 1)) for s in settings],
                                               "config_name string, config_value string, description string, updated_at timestamp")}
    return tables


def test_only_changed_cycles_are_scored(spark, scratch):
    store = AuditStore(spark, scratch)
    first, second = "/in/Billing_Cycle_01-1-2025.xlsx", "/in/Billing_Cycle_02-1-2025.xlsx"
    files = [(first, 1, "90000.00")]

    def run(settings=()):
        tables = tables_of(spark, files, settings)
        found = [(r.month, r.file_path, r.reason, r.stored_rows, r.scored_rows) for r in backfill.catch_up(tables, store).orderBy("month").collect()]
        for stored, live in ((store.read_facts(), score_cycles(tables)), (store.read_cycles("cases"), build_anomaly_cases(tables))):
            columns = [c for c in live.columns if c in stored.columns]
            assert sorted(map(tuple, stored.select(columns).collect()), key=str) == sorted(map(tuple, live.select(columns).collect()), key=str)
        return found, {r.month: r.load for r in store.read_snapshot("cycle_loads").collect()}

    assert run()[0] == [(1, first, "new", 0, 3)]
    files.append((second, 2, "100.00"))
    found, loads = run()
    assert found == [(1, first, None, 3, 0), (2, second, "new", 0, 3)]
    found, same = run()
    assert [f[2:] for f in found] == [(None, 3, 0)] * 2 and same == loads
    corrected = first.replace(".xlsx", "_corrected.xlsx")
    files.append((corrected, 3, "100.00"))
    found, later = run()
    assert found == [(1, corrected, "corrected", 3, 3), (2, second, None, 3, 0)]
    assert later[2] == loads[2] and later[1] != loads[1]
    assert [f[2:] for f in run([("z_score_threshold", "3")])[0]] == [("settings", 3, 3)] * 2
    assert set(SCORED_COLUMNS) <= set(store.read_facts().columns)
