"""Workbook writing and decoding.  The workbooks here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyscope.functions.xlsx import iter_sheet_rows, write_workbook
from tallyscope.plans.scoring import SCORED_COLUMNS, score_cycles
from tallyscope.sinks.workbooks import write_cycle_workbooks
from tallyscope.sources.workbooks import SheetReader, scan_workbooks, workbook_rejects, workbook_rows


def test_write_and_read_back_cells(tmp_path):
    path = tmp_path / "book.xlsx"
    write_workbook(str(path), [
        ("First", ["a", "b", "c"], iter([(2, ["x & y", 1.5, None]), (5, ["", 7, True])])),
        ("Second <2>", ["only"], iter([(2, ["ünïcödé"])])),
    ])
    rows = list(iter_sheet_rows(path.read_bytes()))
    assert rows[0] == ("First", 1, {0: "a", 1: "b", 2: "c"})
    assert rows[1] == ("First", 2, {0: "x & y", 1: "1.5"})
    assert rows[2] == ("First", 5, {0: "", 1: "7", 2: "1"})
    assert rows[4] == ("Second <2>", 2, {0: "ünïcödé"})


def test_scan_matches_headers_by_name_and_rejects_damaged_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # columns in another order, and a sheet without the description column
    write_workbook(str(folder / "Billing_Cycle_01-5-2025.xlsx"), [
        ("Subscription Plans", ["Billing_CODE", "Bill_TYPE", "Active Month", "1_Months_ago",
                                "Year", "Month", "Bill Cycle Number"],
         iter([(2, ["SUB0000001", "SUB", "10.50", "n/a", 2025, 1, 5]),
               (4, ["SUB0000002", "SUB", None, "3", 2025, 1, 5])])),
    ])
    (folder / "Billing_Cycle_02-5-2025.xlsx").write_bytes(b"damaged")
    decoded = scan_workbooks(spark, str(folder))
    rows = workbook_rows(decoded).orderBy("row_no").collect()
    assert [(r.row_no, r.billing_code, r.active_month, r.months_ago_1, r.description, r.year)
            for r in rows] == [(2, "SUB0000001", "10.50", "n/a", None, 2025),
                               (4, "SUB0000002", None, "3", None, 2025)]
    rejects = workbook_rejects(decoded).collect()
    assert len(rejects) == 1 and rejects[0].source_file.endswith("02-5-2025.xlsx")


def test_each_cycle_is_one_workbook_with_all_and_flagged_rows(spark, tiny_tables, tmp_path):
    scored = score_cycles(tiny_tables).cache()
    out = tmp_path / "exports"
    write_cycle_workbooks(scored, str(out), sheet_rows=10)
    expected = {}
    for r in scored.collect():
        expected.setdefault(f"Cycle_{r.month:02d}-{r.cycle_number:02d}-{r.year:04d}.xlsx", []).append((r.bill_type, r.row_no, r.is_anomaly))
    scored.unpersist()
    assert sorted(os.listdir(out)) == sorted(expected)
    for name, rows in expected.items():
        sheets = {}
        for sheet, _, cells in iter_sheet_rows((out / name).read_bytes()):
            sheets.setdefault(sheet, []).append(cells)
        assert all(cells[0] == dict(enumerate(SCORED_COLUMNS)) and 2 <= len(cells) <= 11 for cells in sheets.values())
        assert len([s for s in sheets if s.startswith("All_Data")]) == -(-len(rows) // 10)
        for start, wanted in (("All_Data", rows), ("Anomalies", [r for r in rows if r[2]])):
            read = [(c[3], int(c[5]), c[20] == "1") for s, cells in sheets.items() if s.startswith(start) for c in cells[1:]]
            assert sorted(read) == sorted(wanted)
    with pytest.raises(FileExistsError):
        write_cycle_workbooks(scored, str(out))


def test_a_failed_write_leaves_no_workbook(spark, tiny_tables, tmp_path):
    fail = F.when((F.col("year") == 2025) & (F.col("month") == 3), F.raise_error(F.lit("made-up failure")).cast("double")).otherwise(F.col("active"))
    with pytest.raises(Exception, match="made-up failure"):
        write_cycle_workbooks(score_cycles(tiny_tables).withColumn("active", fail), str(tmp_path / "exports"))
    assert os.listdir(tmp_path / "exports") == []


def test_each_sheet_is_a_partition(spark, tmp_path):
    def sheet(number):
        return f"Sheet {number}", ["Billing_CODE", "Bill_TYPE"], iter([(i + 2, [f"C{number}-{i}", "SUB"]) for i in range(25_000 * (number == 1) + 1)])

    write_workbook(str(tmp_path / "a.xlsx"), [sheet(1), sheet(2), ("Empty", ["Billing_CODE"], iter([]))])
    write_workbook(str(tmp_path / "b.xlsx"), [sheet(3)])
    (tmp_path / "c.txt").write_text("no workbook")
    decoded = scan_workbooks(spark, str(tmp_path))
    assert decoded.rdd.getNumPartitions() == 4
    counts = {(os.path.basename(r.source_file), r.sheet_name): r["count"] for r in decoded.groupBy("source_file", "sheet_name").count().collect()}
    assert counts == {("a.xlsx", "Sheet 1"): 25_001, ("a.xlsx", "Sheet 2"): 1, ("b.xlsx", "Sheet 3"): 1}
    assert scan_workbooks(spark, f"file://{tmp_path}", "b*").count() == 1
    assert scan_workbooks(spark, str(tmp_path), "none*").count() == 0


def test_a_sheet_is_decoded_once_and_a_damaged_one_gives_no_rows(tmp_path, monkeypatch):
    path = tmp_path / "a.xlsx"
    rows = [(i + 2, [f"C{i}"]) for i in range(20_001)]
    write_workbook(str(path), [("Good", ["Billing_CODE"], iter(rows)), ("Damaged", ["Billing_CODE"], iter([*rows, ("made-up number", ["C"])]))])
    decoded, decode = [], SheetReader._decode
    monkeypatch.setattr(SheetReader, "_decode", lambda self, sheet: decoded.append(sheet.name) or decode(self, sheet))
    reader = SheetReader(str(tmp_path), "*.xlsx")
    good, damaged = ([row for batch in reader.read(sheet) for row in batch.to_pylist()] for sheet in reader.partitions())
    assert decoded == ["Good", "Damaged"]
    assert [(r["row_no"], r["billing_code"]) for r in good] == [(n, code) for n, (code,) in rows]
    assert [(r["sheet_name"], r["row_no"]) for r in damaged] == [("Damaged", None)] and "ValueError" in damaged[0]["decode_error"]


def test_lookup_workbooks_become_description_rows(spark, tmp_path):
    from tallyscope.operators.lookups import description_lookup
    from tallyscope.sources.workbooks import lookup_rows
    folder = tmp_path / "lookups"
    folder.mkdir()
    # made-up lookup workbooks
    write_workbook(str(folder / "Single_Event_Charge_Codes.xlsx"), [
        ("Codes", ["Billing_CODE", "Billing Code Description"],
         iter([(2, ["SEC0000001", " Late fee "]), (3, ["SEC0000001", "Another"]),
               (4, ["SEC0000002", None])]))])
    write_workbook(str(folder / "Account_Correction_Codes.xlsx"), [
        ("Codes", ["Billing_CODE", "Billing Code Description"], iter([(2, ["ACR0000009", "Refund"])]))])
    write_workbook(str(folder / "Other.xlsx"), [
        ("Codes", ["Billing_CODE", "Billing Code Description"], iter([(2, ["X1", "ignored"])]))])
    rows = lookup_rows(scan_workbooks(spark, str(folder)))
    assert rows.count() == 4
    got = sorted(tuple(r) for r in description_lookup(rows).collect())
    assert got == [("ACR", "ACR0000009", "Refund"), ("SEC", "SEC0000001", "Another"),
                   ("SEC", "SEC0000002", None)]
