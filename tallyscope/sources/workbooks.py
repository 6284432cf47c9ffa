"""Decode landed cycle workbooks into sheet rows, many files in parallel.

A data source lists the workbooks and makes each sheet a partition, so a
large workbook is decoded by several tasks, each of which streams its sheet.
Every sheet is read, whatever its name; the first row of a sheet is its header
and columns are matched by header text, so their order does not matter and a
missing column is null.  A workbook or sheet that cannot be decoded becomes one
reject row with its error instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatch
from itertools import islice
from tempfile import TemporaryFile
from zipfile import ZipFile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tallyscope.functions.xlsx import iter_rows, shared_strings, sheet_members

# Workbook header text and the column it fills.
HEADER_COLUMNS = {
    "Year": "year",
    "Month": "month",
    "Bill Cycle Number": "cycle_number",
    "Bill_TYPE": "bill_type",
    "Billing_CODE": "billing_code",
    "1_Months_ago": "months_ago_1",
    "2_Months_ago": "months_ago_2",
    "3_Months_ago": "months_ago_3",
    "4_Months_ago": "months_ago_4",
    "5_Months_ago": "months_ago_5",
    "Active Month": "active_month",
    "Billing Code Description": "description",
}

CELL_COLUMNS = list(HEADER_COLUMNS.values())

DECODED_SCHEMA = ("source_file string, sheet_name string, row_no bigint, "
                  + ", ".join(f"{c} string" for c in CELL_COLUMNS) + ", decode_error string")

ARROW_SCHEMA = pa.schema([("source_file", pa.string()), ("sheet_name", pa.string()), ("row_no", pa.int64()),
                          *[(c, pa.string()) for c in CELL_COLUMNS], ("decode_error", pa.string())])

# Rows handed back to Spark at a time, to bound a task's memory.
_CHUNK = 20_000


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or a URI, and the path in it."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


@dataclass
class Sheet(InputPartition):
    """A sheet of a workbook, or a workbook whose sheets cannot be listed."""

    path: str
    name: str | None = None
    member: str | None = None
    error: str | None = None


class SheetReader(DataSourceReader):
    def __init__(self, folder: str, pattern: str):
        self.folder, self.pattern = folder, pattern

    def partitions(self) -> list[Sheet]:
        system, root = file_system(self.folder)
        found = []
        for file in system.get_file_info(fs.FileSelector(root, recursive=True)):
            if file.type != fs.FileType.File or not fnmatch(file.base_name, self.pattern):
                continue
            try:
                with system.open_input_file(file.path) as source, ZipFile(source) as workbook:
                    found += [Sheet(file.path, *sheet) for sheet in sheet_members(workbook)]
            except Exception as error:
                found.append(Sheet(file.path, error=f"{type(error).__name__}: {error}"))
        return found or [Sheet("")]

    def read(self, sheet: Sheet) -> Iterator[pa.RecordBatch]:
        error = sheet.error
        if sheet.member:
            # Rows wait in a file until the sheet's end, as a damaged sheet gives none.
            with TemporaryFile() as held:
                try:
                    rows = self._decode(sheet)
                    with pa.ipc.new_stream(held, ARROW_SCHEMA) as out:
                        while chunk := list(islice(rows, _CHUNK)):
                            out.write_batch(pa.RecordBatch.from_pylist(chunk, ARROW_SCHEMA))
                except Exception as failure:
                    error = f"{type(failure).__name__}: {failure}"
                else:
                    held.seek(0)
                    yield from pa.ipc.open_stream(held)
        if error:
            yield pa.RecordBatch.from_pylist([{"source_file": sheet.path, "sheet_name": sheet.name, "decode_error": error}], ARROW_SCHEMA)

    def _decode(self, sheet: Sheet) -> Iterator[dict]:
        system, _ = file_system(self.folder)
        with system.open_input_file(sheet.path) as source, ZipFile(source) as workbook:
            rows = iter_rows(workbook, sheet.member, shared_strings(workbook))
            _, header = next(rows, (0, {}))
            columns = {i: HEADER_COLUMNS.get(text.strip()) for i, text in header.items()}
            for number, cells in rows:
                values = {columns[i]: text for i, text in cells.items() if columns.get(i)}
                yield {"source_file": sheet.path, "sheet_name": sheet.name, "row_no": number, **values}


class WorkbookSheets(DataSource):
    @classmethod
    def name(cls) -> str:
        return "workbook_sheets"

    def schema(self) -> str:
        return DECODED_SCHEMA

    def reader(self, schema) -> SheetReader:
        return SheetReader(self.options["path"], self.options["pattern"])


def scan_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Decoded rows of every workbook under `folder` whose name matches
    `pattern`, with `decode_error` set on the one row of a failed sheet or file.
    `folder` is a path or a URI that Arrow knows (file, hdfs, s3, gs)."""
    spark.dataSource.register(WorkbookSheets)
    return spark.read.format("workbook_sheets").option("pattern", pattern).load(folder)


def workbook_rows(decoded: DataFrame) -> DataFrame:
    """Decoded rows in the landed-rows layout: cycle cells as integers,
    amounts and texts as they were written."""
    ok = decoded.filter(F.col("decode_error").isNull())
    as_int = {c: F.col(c).try_cast("double").try_cast("int") for c in
              ("year", "month", "cycle_number")}
    return ok.select("source_file", "sheet_name", "row_no",
                     *[as_int[c].alias(c) if c in as_int else F.col(c) for c in CELL_COLUMNS])


def workbook_rejects(decoded: DataFrame) -> DataFrame:
    """Workbooks that could not be decoded, with the error."""
    return decoded.filter(F.col("decode_error").isNotNull()).select("source_file",
                                                                    "decode_error")


# Lookup workbooks and the bill type whose descriptions each one holds.
LOOKUP_FILES = {
    "Single_Event_Charge_Codes.xlsx": "SEC",
    "Account_Correction_Codes.xlsx": "ACR",
}


def lookup_rows(decoded: DataFrame) -> DataFrame:
    """Description lookup rows from decoded lookup workbooks, in the layout of
    `code_descriptions`: the bill type comes from the workbook's name, and
    workbooks that are not lookups are left out."""
    name = F.substring_index(F.col("source_file"), "/", -1)
    bill_type = None
    for file_name, code in LOOKUP_FILES.items():
        bill_type = (F.when(name == file_name, F.lit(code)) if bill_type is None
                     else bill_type.when(name == file_name, F.lit(code)))
    ok = decoded.filter(F.col("decode_error").isNull()).withColumn("bill_type", bill_type)
    return ok.filter(F.col("bill_type").isNotNull() & F.col("billing_code").isNotNull()).select(
        "billing_code", "bill_type", "description", name.alias("lookup_file"))
