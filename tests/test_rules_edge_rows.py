"""Hand-computed edge rows for the three rule sets, amount parsing, display
text and row numbering.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyscope.functions.amounts import amount_as_double
from tallyscope.functions.positions import with_position
from tallyscope.functions.text import dollars, percent, trim_space
from tallyscope.operators.rules import add_business_flag, add_threshold_terms
from tallyscope.operators.thresholds import Thresholds
from tallyscope.plans.cases import cases_from_terms
from tallyscope.plans.scoring import rows_of_files, score_rows

ROW_SCHEMA = ("source_file string, sheet_name string, row_no bigint, year int, month int, "
              "cycle_number int, bill_type string, billing_code string, months_ago_1 string, "
              "months_ago_2 string, months_ago_3 string, months_ago_4 string, "
              "months_ago_5 string, active_month string, description string")

# name, type, code, history h5..h1 (None = missing), active,
# expected: avg, pct, drop, new, statistical, threshold, business
EDGE_ROWS = [
    ("steady", "SUB", "SUB1", ["100000"] * 5, "100000", 100000.0, 0.0, False, False, False, False, False),
    ("both limits met", "SUB", "SUB2", ["200000"] * 5, "250000", 200000.0, 0.25, False, False, False, True, True),
    ("exactly 50 percent", "ACR", "ACR1", ["100000"] * 5, "150000", 100000.0, 0.5, False, False, False, True, True),
    ("small amount doubles", "ADD", "ADD1", ["100"] * 5, "200", 100.0, 1.0, False, False, True, False, False),
    ("new code", "SEC", "SEC1", [None] * 5, "500", None, None, False, True, True, False, True),
    ("falls to zero", "SEC", "SEC2", ["100000"] * 5, "0", 100000.0, -1.0, True, False, True, True, True),
    ("vanishes", "SEC", "SEC3", ["100000"] * 5, None, 100000.0, None, True, False, True, False, True),
    ("zero baseline", "ADD", "ADD2", ["0"] * 5, "30000", 0.0, None, False, False, True, False, False),
    ("always zero", "ADD", "ADD3", ["0"] * 5, "0", 0.0, None, True, False, True, False, False),
    ("all missing", "ACR", "ACR2", [None] * 5, None, None, None, False, False, False, False, False),
    ("gaps and junk", "SUB", "SUB3", [None, "n/a", "100", None, "300"], "200", 200.0, 0.0, False, False, False, False, False),
    ("negative baseline", "ACR", "ACR3", ["-100000"] * 5, "-200000", -100000.0, 1.0, False, False, True, False, False),
    ("grand total", "SUB", "Grand Total", ["1000"] * 5, "1000", 1000.0, 0.0, False, False, False, False, True),
    ("unknown type", "XXX", "XXX1", ["100000"] * 5, "200000", 100000.0, 1.0, False, False, True, False, False),
]


def _cycle_rows(spark, rows):
    """One made-up file per row; history listed oldest (h5) first."""
    data = []
    for i, (name, bill_type, code, hist, active) in enumerate(rows):
        h5, h4, h3, h2, h1 = hist
        data.append((f"/landing/f{i}.xlsx", "Sheet", i + 2, None, None, None, bill_type, code,
                     h1, h2, h3, h4, h5, active, ""))
    return spark.createDataFrame(data, ROW_SCHEMA)


def _files(spark, n, per_file_cycle=True):
    when = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(f"/landing/f{i}.xlsx", 2025, 1, (i + 1) if per_file_cycle else 1, when)
         for i in range(n)],
        "file_path string, year int, month int, cycle_number int, modified_at timestamp")


@pytest.fixture(scope="module")
def edge_result(spark):
    t = Thresholds()
    rows = _cycle_rows(spark, [(r[0], r[1], r[2], r[3], r[4]) for r in EDGE_ROWS])
    scored = score_rows(rows_of_files(rows, _files(spark, len(EDGE_ROWS))), t)
    ruled = add_business_flag(add_threshold_terms(scored, t))
    return {r.row_no - 2: r for r in ruled.collect()}


@pytest.mark.parametrize("i", range(len(EDGE_ROWS)), ids=[r[0] for r in EDGE_ROWS])
def test_edge_row(edge_result, i):
    name, _, _, _, _, avg, pct, drop, new, stat, thr, bus = EDGE_ROWS[i]
    r = edge_result[i]
    assert r.rolling_avg == pytest.approx(avg) if avg is not None else r.rolling_avg is None
    assert r.pct == pytest.approx(pct) if pct is not None else r.pct is None
    assert r.z is None
    assert (r.drop_to_zero, r.new_code) == (drop, new)
    assert (r.is_anomaly, r.flag_threshold, r.flag_business) == (stat, thr, bus)


def test_cases_are_chosen_without_parsing_cells_again(spark, capsys):
    rows = _cycle_rows(spark, [r[:5] for r in EDGE_ROWS])
    scored = score_rows(rows_of_files(rows, _files(spark, len(EDGE_ROWS))), Thresholds())
    cases = cases_from_terms(add_threshold_terms(scored, Thresholds()))
    assert sorted(r.billing_code for r in cases.collect()) == sorted(r[2] for r in EDGE_ROWS if r[10])
    cases.explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)


@pytest.mark.parametrize("rows, flagged", [(9, True), (8, False)])
def test_zscore_alone(spark, rows, flagged):
    """One cycle: history 1,000,000 everywhere, one row rises to 1,100,000.
    With nine rows its z is 8/3 (flagged); with eight rows it is 2.47."""
    data = [("r", "SUB", f"SUB{i}", ["1000000"] * 5, "1000000") for i in range(rows - 1)]
    data.append(("r", "SUB", "SUBX", ["1000000"] * 5, "1100000"))
    cycle_rows = _cycle_rows(spark, data)
    files = _files(spark, rows, per_file_cycle=False)
    scored = score_rows(rows_of_files(cycle_rows, files), Thresholds())
    top = scored.filter(F.col("billing_code") == "SUBX").first()
    if rows == 9:
        assert top.z == pytest.approx(8 / 3)
    assert top.is_anomaly is flagged
    assert scored.filter(F.col("billing_code") != "SUBX").filter("is_anomaly").count() == 0


def test_only_plain_decimals_are_amounts(spark):
    cells = ["-0.50", "12", "007.25", "n/a", "#N/A", "-", "", "NaN", "1,000.00", "1e5",
             " 12", "12.", ".5", "+3", None]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(amount_as_double(F.col("c")).alias("v")).collect()]
    assert got[:3] == [-0.5, 12.0, 7.25]
    assert all(v is None for v in got[3:])


def test_display_text_rounds_half_up(spark):
    df = spark.createDataFrame([(-0.004,), (0.125,), (1234567.895,), (-12.345,), (None,)],
                               "v double")
    got = [tuple(r) for r in df.select(dollars(F.col("v")), percent(F.col("v"))).collect()]
    assert got == [("$0.00", "-0.40%"), ("$0.13", "12.50%"), ("$1,234,567.90", "123456789.50%"),
                   ("-$12.35", "-1234.50%"), (None, None)]


def test_trim_removes_unicode_space(spark):
    df = spark.createDataFrame([("  Ana　\t",), (" ",)], "s string")
    assert [r.t for r in df.select(trim_space(F.col("s")).alias("t")).collect()] == ["Ana", ""]


def test_positions_equal_a_sort(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, k int").repartition(5)
    numbered = with_position(df, [F.col("a").desc(), F.col("b"), F.col("k")], partitions=6)
    got = [(r.position, r.k) for r in numbered.collect()]
    expected = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert sorted(got) == [(i + 1, r[2]) for i, r in enumerate(expected)]
