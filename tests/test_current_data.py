"""Jobs see what has landed by now, whatever its size, order or age.  All rows here are made up."""

from __future__ import annotations

import datetime as dt
import zipfile
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import functions as F

from tallyscope import jobs
from tallyscope.functions.amounts import amount_as_double, amount_as_money, is_plain_decimal
from tallyscope.functions.text import dollars, percent, signed_fixed
from tallyscope.functions.xlsx import write_workbook
from tallyscope.plans.postings import build_ladder
from tallyscope.plans.reconciliation import posting_reconciliation
from tallyscope.plans.research import code_trends
from tallyscope.plans.workflow import case_aging
from tallyscope.sinks.store import AuditStore
from tallyscope.sources.cycle_files import parse_cycle_name
from tallyscope.sources.tables import BillingTables, billing_tables, table_path
from tallyscope.sources.workbooks import scan_workbooks, workbook_rows
from tallyscope.streaming.ledgers import read_posting_totals, start_posting_totals

POSTING = ("posting_id long, account_id long, bill_type string, billing_code string, year int, month int, "
           "cycle_number int, amount decimal(15,2), posted_at timestamp")


def posting(number, month, posted):
    return number, 1, "SUB", "SUB1", 2025, month, 1, Decimal("2.50"), posted


def test_files_that_land_later_in_a_session_count(spark, scratch):
    path = table_path(scratch, "charge_postings")
    rows = spark.createDataFrame([posting(i, 1, dt.datetime(2025, 1, 3)) for i in range(50)], POSTING)
    rows.write.parquet(path)
    assert jobs.posting_duplicates(spark, scratch).count() == 0
    rows.write.mode("append").parquet(path)
    assert jobs.posting_duplicates(spark, scratch).count() == 50


def test_reports_leave_nothing_cached(spark, sf_tiny):
    spark.catalog.clearCache()
    jobs.kpis(spark, sf_tiny).collect()
    jobs.cycle_stats(spark, sf_tiny).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_only_whole_cells_and_names_match(spark):
    cells = spark.createDataFrame([("12",), ("12\n",), ("-1.50",), (" 1",)], "t string")
    read = cells.select(amount_as_double(F.col("t")), is_plain_decimal(F.col("t"))).collect()
    assert [tuple(r) for r in read] == [(12.0, True), (None, False), (-1.5, True), (None, False)]
    names = spark.createDataFrame([("/x/Billing_Cycle_01-5-2025.xlsx",), ("/x/Billing_Cycle_01-5-2025.xlsx\n",)], "file_path string")
    assert [r.month for r in parse_cycle_name(names).collect()] == [1, None]


def test_amounts_of_eighteen_digits(spark):
    text = "123456789012345678.25"
    row = spark.range(1).select(
        amount_as_money(F.lit(text)), dollars(F.lit(-1e17)), dollars(F.lit(-0.004)), dollars(F.lit(1e30)),
        dollars(F.lit(1234.565)), signed_fixed(F.lit(-12345.25), 1), percent(F.lit(1e16)), dollars(F.lit(None).cast("double"))).first()
    assert tuple(row) == (Decimal(text), "-$100,000,000,000,000,000.00", "$0.00", "$1,000,000,000,000,000,000,000,000,000,000.00",
                          "$1,234.57", "-12345.3", "1000000000000000000.00%", None)


def test_workbook_damaged_near_its_end_gives_no_rows(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    good, bad = folder / "Billing_Cycle_01-5-2025.xlsx", folder / "Billing_Cycle_02-5-2025.xlsx"
    write_workbook(str(good), [("S", ["Billing_CODE"], iter([(i + 2, [f"C{i}"]) for i in range(25_000)]))])
    with zipfile.ZipFile(good) as source, zipfile.ZipFile(bad, "w") as target:
        for name in source.namelist():
            content = source.read(name)
            target.writestr(name, content[:-2000] if "sheet1" in name else content)
    assert {r[0].rpartition("/")[2] for r in workbook_rows(scan_workbooks(spark, str(folder))).select("source_file").distinct().collect()} == {good.name}


def test_posting_five_months_late_reaches_its_month(spark, scratch):
    folder = f"{scratch}/landing"
    store = AuditStore(spark, f"{scratch}/store")
    for number, (month, posted) in enumerate([(6, dt.datetime(2025, 6, 3)), (1, dt.datetime(2025, 1, 3)), (1, dt.datetime(2025, 1, 3))]):
        rows = spark.createDataFrame([posting(min(number, 1), month, posted)], POSTING)
        rows.write.mode("append").parquet(folder)
        start_posting_totals(spark.readStream.schema(POSTING).parquet(folder), store, f"{scratch}/checkpoint").awaitTermination()
    assert {(r.month, r.total_amount, r.postings) for r in read_posting_totals(store).collect()} == {
        (6, Decimal("2.50"), 1), (1, Decimal("2.50"), 1)}


def test_case_aging_knows_nothing_after_its_time(tiny_tables):
    from tallyscope.plans.reports import AuditFrames
    found = case_aging(AuditFrames(tiny_tables), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)).collect()
    assert found and all(r.days_open >= 0 and (r.days_since_update or 0) >= 0 for r in found)


def test_reconciliation_by_hand(spark, scratch):
    name = "/x/Billing_Cycle_01-{}-2025.xlsx"
    tables = {
        "cycle_files": ([(name.format(c), dt.datetime(2025, 2, c)) for c in (1, 2)], "file_path string, modified_at timestamp"),
        "cycle_rows": ([(name.format(1), "SUB", "A", "10.005"), (name.format(2), "SUB", "A", "5"), (name.format(2), "SUB", "B", "n/a"),
                        (name.format(2), "SUB", "Grand Total", "99")], "source_file string, bill_type string, billing_code string, active_month string"),
        "ledger_entries": ([(1, "SUB", "A", 2025, 1, 1, Decimal("5.00")), (2, "SUB", "A", 2025, 1, 2, Decimal("10.01")),
                            (2, "SUB", "A", 2025, 1, 2, Decimal("10.01")), (3, "SUB", "C", 2025, 2, 7, Decimal("-1.00"))],
                           "entry_id long, bill_type string, billing_code string, year int, month int, cycle_number int, amount decimal(15,2)"),
    }
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(scratch, table))
    found = {tuple(r)[1:] for r in posting_reconciliation(billing_tables(spark, scratch))
             .withColumn("disagreeing_cycles", F.concat_ws(",", "disagreeing_cycles")).collect()}
    money = lambda *values: tuple(map(Decimal, values))
    assert found == {("A", 2025, 1, *money("15.01", "15.01", "0"), "1,2"), ("B", 2025, 1, *money("0", "0", "0"), ""),
                     ("C", 2025, 2, *money("0", "-1", "1"), "7")}


def test_totals_and_cells_beyond_sixty_four_bits(spark):
    large = "decimal(18,2)"
    rows = [(i, 1, "SUB", "SUB1", 2025, month, 1, "9999999999999999.99", dt.datetime(2025, month, 3)) for i, month in enumerate([1] * 99 + [2])]
    postings = spark.createDataFrame(rows, POSTING.replace("decimal(15,2)", "string")).withColumn("amount", F.col("amount").cast(large))
    found = build_ladder(postings).orderBy("month").select("active", "h1").collect()
    assert [tuple(r) for r in found] == [(Decimal("989999999999999999.01"), None), (Decimal("9999999999999999.99"), Decimal("989999999999999999.01"))]


def test_trends_keep_parts_of_a_cent(spark):
    rows = [("SUB", "SUB1", 2025, month, 1.004 * month, False) for month in (1, 2, 3)]
    frames = SimpleNamespace(scored=spark.createDataFrame(rows, "bill_type string, billing_code string, year int, month int, active double, is_anomaly boolean"))
    assert abs(code_trends(frames).first()["slope"] - 1.004) < 1e-9


def test_a_cell_of_forty_digits_adds_nothing(spark):
    tables = BillingTables(spark, "")
    path = "/in/Billing_Cycle_01-1-2025.xlsx"
    tables._read = {
        "cycle_files": spark.createDataFrame([(path, dt.datetime(2025, 1, 9))], "file_path string, modified_at timestamp"),
        "cycle_rows": spark.createDataFrame([(path, "SUB", "SUB1", "9" * 40), (path, "SUB", "SUB1", "2.50")],
                                            "source_file string, bill_type string, billing_code string, active_month string"),
        "ledger_entries": spark.createDataFrame([(1, "SUB", "SUB1", 2025, 1, 1, Decimal("2.50"))], "entry_id long, bill_type string, billing_code "
                                                "string, year int, month int, cycle_number int, amount decimal(15,2)")}
    row = posting_reconciliation(tables).first()
    assert (row["workbook_amount"], row["difference"], row["disagreeing_cycles"]) == (Decimal("2.50"), Decimal("0.00"), [])
