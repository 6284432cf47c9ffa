"""Write one workbook per cycle: an 'All_Data' sheet with every scored row
and an 'Anomalies' sheet with the flagged ones (left out when empty).

A data source writes them.  Rows are dealt out by cycle and sorted, so a task
gets the rows of a cycle one after the other and streams them into its
workbook; a cycle of any size stays one file and is never held in memory.  A
sheet that is full goes on in the next one ('All_Data 2', ...).  Tasks write
under names of their own attempt, and only when all have ended do the
workbooks get their final names, so a failed or repeated task leaves no part
of one behind.
"""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice

from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from tallyscope.functions.xlsx import MAX_SHEET_ROWS, write_workbook
from tallyscope.plans.exports import SHEET_ALL, SHEET_ANOMALIES
from tallyscope.plans.scoring import SCORED_COLUMNS
from tallyscope.sources.cycle_files import CYCLE_KEY
from tallyscope.sources.workbooks import file_system

FLAG = SCORED_COLUMNS.index("is_anomaly")


def _sheets(name: str, rows: Iterator[tuple], size: int) -> Iterator[tuple]:
    """As many sheets of `size` rows as the rows need."""
    number = 1
    while first := next(rows, None):
        part = islice(chain([first], rows), size)
        yield name if number == 1 else f"{name} {number}", SCORED_COLUMNS, enumerate(part, 2)
        number += 1


def write_cycle(target, rows: Iterator[tuple], sheet_rows: int) -> None:
    """Write a cycle's rows, then the flagged ones, which wait in a temporary file of the task."""
    with tempfile.TemporaryFile() as flagged:
        def noted() -> Iterator[tuple]:
            for row in rows:
                if row[FLAG]:
                    pickle.dump(row, flagged)
                yield row

        def again() -> Iterator[tuple]:
            end = flagged.tell()
            flagged.seek(0)
            while flagged.tell() < end:
                yield pickle.load(flagged)

        write_workbook(target, chain(_sheets(SHEET_ALL, noted(), sheet_rows), _sheets(SHEET_ANOMALIES, again(), sheet_rows)))


@dataclass
class WrittenFiles(WriterCommitMessage):
    """(attempt's name, final name) of the workbooks of a task."""

    files: list[tuple[str, str]]


class CycleWorkbookWriter(DataSourceWriter):
    def __init__(self, folder: str, sheet_rows: int):
        self.folder, self.sheet_rows = folder, sheet_rows

    def write(self, iterator: Iterator[Row]) -> WrittenFiles:
        system, root = file_system(self.folder)
        files = []
        for (year, month, cycle), rows in groupby(map(tuple, iterator), key=lambda r: r[:3]):
            final = f"{root}/Cycle_{month:02d}-{cycle:02d}-{year:04d}.xlsx"
            files.append((f"{final}.{uuid.uuid4().hex}.part", final))
            try:
                with system.open_output_stream(files[-1][0]) as target:
                    write_cycle(target, rows, self.sheet_rows)
            except Exception:
                for part, _ in files:
                    system.delete_file(part)
                raise
        return WrittenFiles(files)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        system, _ = file_system(self.folder)
        for part, final in chain.from_iterable(m.files for m in messages if m):
            system.move(part, final)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        system, _ = file_system(self.folder)
        for part, _ in chain.from_iterable(m.files for m in messages if m):
            system.delete_file(part)


class CycleWorkbooks(DataSource):
    @classmethod
    def name(cls) -> str:
        return "cycle_workbooks"

    def writer(self, schema, overwrite: bool) -> CycleWorkbookWriter:
        return CycleWorkbookWriter(self.options["path"], int(self.options["sheet_rows"]))


def write_cycle_workbooks(scored: DataFrame, out_dir: str, sheet_rows: int = MAX_SHEET_ROWS - 1) -> None:
    """Write the workbooks into `out_dir`, a new or empty folder on storage that
    all executors reach: a path or a URI that Arrow knows (file, hdfs, s3, gs).
    A sheet holds `sheet_rows` rows at most, besides its header."""
    if not 0 < sheet_rows < MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds up to {MAX_SHEET_ROWS - 1} rows besides its header")
    system, root = file_system(out_dir)
    system.create_dir(root)
    if system.get_file_info(fs.FileSelector(root)):
        raise FileExistsError(f"{out_dir} is not empty; workbooks go to a new folder")
    scored.sparkSession.dataSource.register(CycleWorkbooks)
    order = [*CYCLE_KEY, "bill_type", "billing_code", "row_no"]
    (scored.select(*SCORED_COLUMNS).repartition(*[F.col(c) for c in CYCLE_KEY]).sortWithinPartitions(*order)
     .write.format("cycle_workbooks").mode("append").option("sheet_rows", sheet_rows).save(out_dir))
