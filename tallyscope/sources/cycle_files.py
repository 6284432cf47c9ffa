"""Validate landed cycle workbooks and pick the current file of each cycle.

A cycle (year, month, cycle number) is named by its workbook's file name,
`Billing_Cycle_MM-C-YYYY.xlsx`, or `Billing_Cycle_MM-C-YYYY_corrected.xlsx`
for a correction that replaces it.  Office lock files, temporary files,
names without a cycle and files without rows are rejected with a reason.
The valid file that landed last is the cycle's current file.

The listing is one row per landed file, so it stays small however many rows
the workbooks hold; only the set of distinct `source_file` values of the
decoded rows is needed from the large table, and that is a partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CYCLE_KEY = ["year", "month", "cycle_number"]

# Well-formed cycle file name: month 01-12, cycle 1-30 without a leading
# zero, four-digit year, an optional correction suffix, and nothing else.
CYCLE_FILE_NAME_PATTERN = (
    r"\ABilling_Cycle_(0[1-9]|1[0-2])-([1-9]|[12][0-9]|30)-([0-9]{4})(_corrected)?\.xlsx\z"
)

REJECT_BAD_NAME = "bad_name"
REJECT_NO_ROWS = "no_rows"


def file_name(path: F.Column) -> F.Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def parse_cycle_name(files: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add file_name, year, month, cycle_number (null unless well formed) and
    is_correction to a file listing."""
    name = file_name(F.col(path_col))
    well_formed = name.rlike(CYCLE_FILE_NAME_PATTERN)

    def part(i: int) -> F.Column:
        return F.when(well_formed, F.regexp_extract(name, CYCLE_FILE_NAME_PATTERN, i).cast("int"))

    return (files
            .withColumn("file_name", name)
            .withColumn("year", part(3))
            .withColumn("month", part(1))
            .withColumn("cycle_number", part(2))
            .withColumn("is_correction",
                        F.coalesce(well_formed & name.endswith("_corrected.xlsx"), F.lit(False)))
            .withColumn("_well_formed", F.coalesce(well_formed, F.lit(False))))


def row_counts_by_file(cycle_rows: DataFrame) -> DataFrame:
    """Rows read per source file: one partial aggregate over the decoded rows."""
    return cycle_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_read"))


def cycle_file_status(cycle_files: DataFrame, cycle_rows: DataFrame) -> DataFrame:
    """One row per landed file with its parsed cycle, validity, currency and
    reject reason, plus modified_at and the number of rows read from it."""
    counts = row_counts_by_file(cycle_rows).withColumnRenamed("source_file", "file_path")
    return file_status_from_counts(cycle_files, counts)


def file_status_from_counts(cycle_files: DataFrame, counts: DataFrame) -> DataFrame:
    """The file status from a listing and per-file row counts
    (file_path, rows_read), e.g. counts kept by a stream as files land."""
    parsed = parse_cycle_name(cycle_files)
    # The listing has one row per landed file, so its join with the per-file
    # counts stays small; Spark's size estimates decide the join strategy.
    with_counts = parsed.join(counts, "file_path", "left").withColumn(
        "rows_read", F.coalesce(F.col("rows_read"), F.lit(0)).cast("bigint"))
    reason = (F.when(~F.col("_well_formed"), F.lit(REJECT_BAD_NAME))
              .when(F.col("rows_read") == 0, F.lit(REJECT_NO_ROWS)))
    status = with_counts.withColumn("reject_reason", reason).withColumn(
        "is_valid", F.col("reject_reason").isNull())
    latest_first = Window.partitionBy(*CYCLE_KEY, "is_valid").orderBy(
        F.col("modified_at").desc(), F.col("file_path").desc())
    return (status
            .withColumn("_rank", F.row_number().over(latest_first))
            .withColumn("is_current", F.col("is_valid") & (F.col("_rank") == 1))
            .drop("_rank", "_well_formed"))


def cycle_from_path(cycle_files: DataFrame, cycle_rows: DataFrame) -> DataFrame:
    """Per landed file: name, parsed cycle, validity, currency and reject reason."""
    return cycle_file_status(cycle_files, cycle_rows).select(
        "file_path", "file_name", "year", "month", "cycle_number",
        "is_valid", "is_current", "reject_reason")


def current_files(status: DataFrame) -> DataFrame:
    """The current file of every cycle from a file status table."""
    return (status.filter(F.col("is_current"))
            .select("file_path", *CYCLE_KEY, "modified_at", "is_correction", "rows_read"))


def current_cycle_files(cycle_files: DataFrame, cycle_rows: DataFrame) -> DataFrame:
    """The current file of every cycle: file_path, cycle key, modified_at."""
    return current_files(cycle_file_status(cycle_files, cycle_rows))


def quarantined_files(cycle_files: DataFrame, cycle_rows: DataFrame) -> DataFrame:
    """Landed files that are rejected, with their reason."""
    return (cycle_file_status(cycle_files, cycle_rows)
            .filter(~F.col("is_valid"))
            .select("file_path", "file_name", "modified_at", "reject_reason"))


CYCLE_FROM_PATH_SQL = r"""
WITH parsed AS (
  SELECT f.file_path, f.modified_at,
         regexp_extract(f.file_path, '[^/]*$') AS file_name
  FROM cycle_files f
), named AS (
  SELECT *,
         regexp_full_match(file_name,
           'Billing_Cycle_(0[1-9]|1[0-2])-([1-9]|[12][0-9]|30)-([0-9]{4})(_corrected)?\.xlsx') AS ok
  FROM parsed
), counted AS (
  SELECT n.*,
         CASE WHEN ok THEN CAST(regexp_extract(file_name, '^Billing_Cycle_([0-9]+)-', 1) AS INT) END AS month,
         CASE WHEN ok THEN CAST(regexp_extract(file_name, '^Billing_Cycle_[0-9]+-([0-9]+)-', 1) AS INT) END AS cycle_number,
         CASE WHEN ok THEN CAST(regexp_extract(file_name, '^Billing_Cycle_[0-9]+-[0-9]+-([0-9]{4})', 1) AS INT) END AS year,
         EXISTS (SELECT 1 FROM cycle_rows r WHERE r.source_file = n.file_path) AS has_rows
  FROM named n
), classified AS (
  SELECT *,
         CASE WHEN NOT ok THEN 'bad_name' WHEN NOT has_rows THEN 'no_rows' END AS reject_reason
  FROM counted
)
SELECT file_path, file_name, year, month, cycle_number,
       reject_reason IS NULL AS is_valid,
       reject_reason IS NULL AND NOT EXISTS (
         SELECT 1 FROM classified o
         WHERE o.reject_reason IS NULL AND o.year = j.year AND o.month = j.month
           AND o.cycle_number = j.cycle_number
           AND (o.modified_at > j.modified_at
                OR (o.modified_at = j.modified_at AND o.file_path > j.file_path))) AS is_current,
       reject_reason
FROM classified j
"""
