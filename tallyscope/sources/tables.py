"""Readers for the landed billing tables.

Each table is a Parquet dataset under one root folder, named after the table.
Reading goes through `spark.read.parquet`, so filters and column selections
of the jobs reach the scan (predicate pushdown and column pruning).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyscope.sources.cycle_files import cycle_file_status

TABLE_NAMES = (
    "cycle_files",
    "cycle_rows",
    "code_descriptions",
    "rule_settings",
    "charge_postings",
    "ledger_entries",
    "analyst_notes",
    "case_updates",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table by name from the folder `root`."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class BillingTables:
    """The landed tables of one data set, read lazily."""

    spark: SparkSession
    root: str
    _status: DataFrame | None = field(default=None, repr=False)
    _read: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """The table `name`, read once per data set."""
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.root, name)
        return self._read[name]

    def file_status(self) -> DataFrame:
        """Per landed file: parsed cycle, validity, currency, reject reason and
        rows read.  One row per landed file."""
        if self._status is None:
            self._status = cycle_file_status(self.cycle_files, self.cycle_rows)
        return self._status

    @property
    def cycle_files(self) -> DataFrame:
        """Listing of the landing folder: one row per landed workbook."""
        return self.table("cycle_files")

    @property
    def cycle_rows(self) -> DataFrame:
        """Decoded sheet rows, amounts still as text."""
        return self.table("cycle_rows")

    @property
    def code_descriptions(self) -> DataFrame:
        """SEC and ACR description lookups."""
        return self.table("code_descriptions")

    @property
    def rule_settings(self) -> DataFrame:
        """Rule configuration as name/value text."""
        return self.table("rule_settings")

    @property
    def charge_postings(self) -> DataFrame:
        """Long-form charges, one row per posting."""
        return self.table("charge_postings")

    @property
    def ledger_entries(self) -> DataFrame:
        """General ledger bookings of the billed amounts, one row per entry."""
        return self.table("ledger_entries")

    @property
    def analyst_notes(self) -> DataFrame:
        """Notes submitted by analysts."""
        return self.table("analyst_notes")

    @property
    def case_updates(self) -> DataFrame:
        """Workflow status changes of anomaly cases."""
        return self.table("case_updates")


def billing_tables(spark: SparkSession, root: str) -> BillingTables:
    return BillingTables(spark, root)
