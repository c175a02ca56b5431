"""Standard layout of the job output tables under a single root directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from viewledger import schema
from viewledger.sources.jdbc import Database, JdbcTable
from viewledger.sources.tables import CsvFolder, ParquetTable


@dataclass(frozen=True)
class Warehouse:
    """Defines the tables under ``root``. Each table is created on its first write."""

    root: str
    single_csv_file: bool = False

    @property
    def daily(self) -> ParquetTable:
        """Viewing seconds per contract, day and category."""
        return ParquetTable(
            f"{self.root}/daily", schema.DAILY_USAGE, "log_date", rebalance=True
        )

    @property
    def daily_csv(self) -> CsvFolder:
        """CSV export of the rows appended to ``daily``."""
        return CsvFolder(f"{self.root}/daily_csv", schema.DAILY, self.single_csv_file)

    @property
    def statistics(self) -> ParquetTable:
        """Totals, taste and most-watched category per month and contract."""
        return ParquetTable(
            f"{self.root}/statistics", schema.MONTHLY_STATISTICS, "month"
        )

    @property
    def statistics_csv(self) -> CsvFolder:
        """CSV export of the rows appended to ``statistics``."""
        path = f"{self.root}/statistics_csv"
        return CsvFolder(path, schema.MONTHLY_STATISTICS, self.single_csv_file)

    @property
    def segment_history(self) -> ParquetTable:
        """Ranges of consecutive months that each contract spent in the same segment."""
        return ParquetTable(
            f"{self.root}/segment_history", schema.SEGMENT_HISTORY, "to_month"
        )

    @property
    def profiles(self) -> ParquetTable:
        """One row per contract, aggregated over its full history."""
        return ParquetTable(
            f"{self.root}/profiles", schema.CONTRACT_PROFILES, "current_segment"
        )

    @property
    def reach_sketches(self) -> ParquetTable:
        """Mergeable audience sketches per day and category."""
        path = f"{self.root}/reach_sketches"
        return ParquetTable(path, schema.REACH_SKETCHES, "log_date", rebalance=True)

    @property
    def quarantine(self) -> ParquetTable:
        """Raw lines rejected during the load, with the rejection reason."""
        return ParquetTable(f"{self.root}/quarantine", schema.QUARANTINE)

    @property
    def accepted_records(self) -> ParquetTable:
        """Records parsed from the lines that are not in ``quarantine``."""
        return ParquetTable(f"{self.root}/accepted_records", schema.USABLE_RECORDS)

    @property
    def reports(self) -> str:
        """Directory containing one small table per report."""
        return f"{self.root}/reports"

    @property
    def live(self) -> str:
        """Directory containing a streaming job's tables and checkpoint."""
        return f"{self.root}/live"


@dataclass(frozen=True, kw_only=True)
class DatabaseWarehouse(Warehouse):
    """A warehouse that stores its daily and monthly tables in a database.

    The ``connection`` section of ``settings`` holds the ``Database`` arguments. The optional
    ``daily`` and ``statistics`` sections may set ``name``, ``column_types`` and ``stored_names``.
    """

    settings: Mapping[str, Mapping[str, Any]] = field(repr=False)

    @property
    def daily(self) -> JdbcTable:
        return self._table("daily", "daily_usage", schema.DAILY, "log_date")

    @property
    def statistics(self) -> JdbcTable:
        return self._table(
            "statistics", "monthly_statistics", schema.MONTHLY_STATISTICS, "month"
        )

    def _table(
        self, section: str, default_name: str, ddl: str, partition_by: str
    ) -> JdbcTable:
        database = Database(**self.settings["connection"])
        table_options = {"name": default_name, **self.settings.get(section, {})}
        return JdbcTable(
            database, schema=ddl, partition_by=partition_by, **table_options
        )
