"""Folder-based Parquet and CSV tables with idempotent, recoverable loads.

Spark writes each load to a hidden staging folder inside the table, and the finished files
are then moved into place::

    _staging/<random>    write in progress; ignored if the job fails
    _pending/<load id>   fully written; the next write completes the commit
    _loads/<load id>     committed; later loads with this id are skipped

Nothing is deleted. Replaced data is archived under ``_loads/<load id>/_replaced`` and can be
restored from there. A table supports one writer at a time and requires a file system with
atomic folder renames.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from viewledger.sources.file_stream import create_file_stream_reader
from viewledger.sources.filesystem import FileSystem, escape_glob
from viewledger.sources.frames import conform_to_schema, parse_schema, create_small_df
from viewledger.workspace import generate_unique_id

_log = logging.getLogger(__name__)


class Table(Protocol):
    """Interface for a job's source or target, backed by a folder or a database table."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows."""

    def partitions(self, spark: SparkSession) -> list[str]:
        """Return the values of the non-empty partitions as sorted strings."""

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df``, creating the table if needed. Skip an already committed ``load_id``."""

    def store(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append ``df`` and return the load's rows as a DataFrame that is cheap to re-read."""

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> list[str]:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions``."""

    def recover(self, spark: SparkSession) -> None:
        """Complete any load left partially committed by an interrupted job."""


@dataclass(frozen=True)
class FolderTable(ABC):
    """Base class implementing the commit protocol shared by Parquet and CSV tables."""

    path: str
    schema: str

    @abstractmethod
    def _reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader for the table's file format."""

    @abstractmethod
    def _write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new folder."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Raise ``RuntimeError`` if a load is only partially committed."""
        fs = FileSystem(spark, self.path)
        if fs.names(f"{self.path}/_pending"):
            raise RuntimeError(
                f"{self.path} has an unfinished load; run its job or recover()."
            )
        reader = self._reader(spark).schema(self.schema)
        return conform_to_schema(reader.load(escape_glob(self.path)), self.schema)

    def loads(self, spark: SparkSession) -> list[str]:
        """Return the ids of the committed loads."""
        return [
            unquote(name)
            for name in FileSystem(spark, self.path).names(f"{self.path}/_loads")
        ]

    def has_load(self, spark: SparkSession, load_id: str) -> bool:
        """Return whether ``load_id`` has been committed."""
        return FileSystem(spark, self.path).exists(self._folder("_loads", load_id))

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df``, creating the table if needed. Skip an already committed ``load_id``."""
        spark = df.sparkSession
        load_id = load_id or generate_unique_id()
        self.recover(spark)
        if self.has_load(spark, load_id):
            _log.info("%s already has the load %s.", self.path, load_id)
        else:
            self._publish(spark, self._stage(df), load_id)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        spark = df.sparkSession
        self.recover(spark)
        self._swap_in(
            spark, self._stage(df), FileSystem(spark, self.path).names(self.path)
        )

    def adopt(self, spark: SparkSession, staging_dir: str, load_id: str) -> None:
        """Like ``append``, but commit already written files on the table's own file system."""
        self.recover(spark)
        if not self.has_load(spark, load_id):
            self._publish(spark, staging_dir, load_id)

    def recover(self, spark: SparkSession) -> None:
        """Prepare for writing: create the table folder and commit any pending loads."""
        fs = FileSystem(spark, self.path)
        fs.make_folder(self.path)
        for load_name in fs.names(f"{self.path}/_pending"):
            pending_dir = f"{self.path}/_pending/{load_name}"
            new_entries = fs.names(pending_dir)
            if fs.exists(f"{pending_dir}/_replaced"):
                replaced_entries = {*new_entries, *fs.names(f"{pending_dir}/_emptied")}
                for name in replaced_entries.intersection(fs.names(self.path)):
                    fs.move(f"{self.path}/{name}", f"{pending_dir}/_replaced/{name}")
            for name in new_entries:
                fs.merge(f"{pending_dir}/{name}", f"{self.path}/{name}")
            fs.move(pending_dir, f"{self.path}/_loads/{load_name}")

    def _folder(self, state: str, load_id: str) -> str:
        if load_id.startswith(("_", ".")):
            raise ValueError(f"A load id cannot start with '_' or '.': {load_id!r}")
        return f"{self.path}/{state}/{quote(load_id, safe='')}"

    def _stage(self, df: DataFrame) -> str:
        staging_dir = self._folder("_staging", generate_unique_id())
        self._write(conform_to_schema(df, self.schema), staging_dir)
        return staging_dir

    def _swap_in(
        self, spark: SparkSession, staging_dir: str, replaced_entries: Iterable[str]
    ) -> None:
        """Commit the staged entries, archiving same-named entries and ``replaced_entries``."""
        fs = FileSystem(spark, self.path)
        fs.make_folder(f"{staging_dir}/_replaced")
        for name in set(replaced_entries).difference(fs.names(staging_dir)):
            fs.make_folder(f"{staging_dir}/_emptied/{name}")
        self._publish(spark, staging_dir, f"replace-{generate_unique_id()}")

    def _publish(self, spark: SparkSession, staging_dir: str, load_id: str) -> None:
        FileSystem(spark, self.path).move(
            staging_dir, self._folder("_pending", load_id)
        )
        self.recover(spark)
        _log.info("Published the load %s to %s.", load_id, self.path)


@dataclass(frozen=True)
class ParquetTable(FolderTable):
    """A Parquet table, optionally partitioned by day, month or another simple value.

    Each task writes its own file to each partition. For loads that span many partitions,
    ``rebalance`` adds a shuffle to write small partitions as one file and split large ones.
    """

    partition_by: str | None = None
    rebalance: bool = False
    sort_by: tuple[str, ...] = ()

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("parquet")

    def _write(self, df: DataFrame, folder: str) -> None:
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.rebalance:
            df = df.hint("rebalance", *partition_columns)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self.sort_by)
        df.write.partitionBy(*partition_columns).parquet(folder)

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream: existing rows first, then newly appended rows."""
        # Spark returns the partition column last, even if no partitions existed at stream start.
        fields = sorted(
            parse_schema(self.schema), key=lambda f: f.name == self.partition_by
        )
        reader = create_file_stream_reader(spark, files_per_batch).option(
            "basePath", self.path
        )
        return conform_to_schema(
            reader.schema(StructType(fields)).parquet(escape_glob(self.path)),
            self.schema,
        )

    def partitions(self, spark: SparkSession) -> list[str]:
        """Return the values of the non-empty partitions, using only the folder listing."""
        return self._partitions_in(spark, self.path)

    def store(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append ``df`` and return the load's rows, read back from its data files.

        If ``load_id`` is already committed, return the rows from that earlier run without
        evaluating ``df``.
        """
        spark = df.sparkSession
        fs = FileSystem(spark, self.path)
        self.recover(spark)
        if not self.has_load(spark, load_id):
            staging_dir = self._stage(df)
            relative_paths = fs.names(staging_dir)
            if self.partition_by:
                relative_paths = [
                    f"{partition}/{name}"
                    for partition in relative_paths
                    for name in fs.names(f"{staging_dir}/{partition}")
                ]
            fs.write_text(f"{staging_dir}/_files", "\n".join(relative_paths))
            self._publish(spark, staging_dir, load_id)
        relative_paths = fs.read_text(
            f"{self._folder('_loads', load_id)}/_files"
        ).splitlines()
        return self._read_files(spark, relative_paths)

    def _read_files(self, spark: SparkSession, relative_paths: list[str]) -> DataFrame:
        """Read the given data files, including any that a later overwrite has archived."""
        fs = FileSystem(spark, self.path)
        df = create_small_df(spark, [], self.schema)
        archive_dirs = (
            f"{self._folder('_loads', load_id)}/_replaced"
            for load_id in self.loads(spark)
        )
        for root in (self.path, *archive_dirs):
            if found_paths := {
                path for path in relative_paths if fs.exists(f"{root}/{path}")
            }:
                reader = (
                    self._reader(spark).schema(self.schema).option("basePath", root)
                )
                df = df.unionByName(
                    reader.load([escape_glob(f"{root}/{path}") for path in found_paths])
                )
                relative_paths = [
                    path for path in relative_paths if path not in found_paths
                ]
        if relative_paths:
            raise FileNotFoundError(f"{self.path} no longer has {relative_paths[0]}.")
        return df

    def replace(self, df: DataFrame, partitions: Iterable[str] = ()) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their values.

        Any of ``partitions`` with no rows in ``df`` are cleared. All other partitions are
        neither read nor written. ``df`` may be derived from the table itself.
        """
        spark = df.sparkSession
        self.recover(spark)
        staging_dir = self._stage(df)
        written_partitions = self._partitions_in(spark, staging_dir)
        self._swap_in(
            spark, staging_dir, [f"{self.partition_by}={value}" for value in partitions]
        )
        return written_partitions

    def _partitions_in(self, spark: SparkSession, folder: str) -> list[str]:
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned.")
        prefix = f"{self.partition_by}="
        names = FileSystem(spark, folder).names(folder)
        if not all(name.startswith(prefix) for name in names):
            raise ValueError(
                f"{folder} holds more than partitions of {self.partition_by}."
            )
        return [unquote(name.removeprefix(prefix)) for name in names]


def split_append(
    df: DataFrame,
    condition: Column,
    matched_table: ParquetTable,
    unmatched_table: ParquetTable,
    load_id: str | None = None,
) -> None:
    """Append each row to one of two unpartitioned tables by ``condition``, in a single pass.

    The files of both tables contain all columns of ``df``. Each table reads only the columns
    in its own schema.
    """
    spark = df.sparkSession
    load_id = load_id or generate_unique_id()
    if matched_table.has_load(spark, load_id) and unmatched_table.has_load(
        spark, load_id
    ):
        return
    staging_dir = f"{unmatched_table.path}/_staging/{generate_unique_id()}"
    df.withColumn("matches", condition.eqNullSafe(True)).write.parquet(
        staging_dir, partitionBy="matches"
    )
    for table, partition in (
        (matched_table, "matches=true"),
        (unmatched_table, "matches=false"),
    ):
        FileSystem(spark, staging_dir).make_folder(f"{staging_dir}/{partition}")
        table.adopt(spark, f"{staging_dir}/{partition}", load_id)


# RFC 4180 quoting, with leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvFolder(FolderTable):
    """A folder of CSV files with headers, in which every value round-trips unchanged.

    Null is written as an empty field and the empty string as ``""``. Values may span lines,
    so files are not splittable; ``rows_per_file`` keeps them small instead.
    ``single_file`` writes the whole load from one task and is intended for small exports.
    ``headers`` maps column names to the header names used in the files.
    """

    single_file: bool = False
    rows_per_file: int = 2_000_000
    headers: Mapping[str, str] = field(default_factory=dict)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        # Empty fields are always read as null. Setting nullValue to a sentinel that never
        # occurs stops Spark from also reading quoted empty strings as null.
        return spark.read.format("csv").options(
            **_CSV_OPTIONS, multiLine=True, nullValue=generate_unique_id()
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        df = df.toDF(*(self.headers.get(name, name) for name in df.columns))
        if self.single_file:
            writer = df.repartition(1).write.option("maxRecordsPerFile", 0)
        else:
            writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.options(**_CSV_OPTIONS).csv(folder)
