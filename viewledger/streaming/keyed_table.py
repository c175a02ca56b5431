"""A merge-on-read Parquet table whose upserts write only the changed rows.

Rewriting the table on every micro-batch would scale with table size. Instead, each batch adds a
delta directory with its changed keys, partitioned by month or bucket, for example. Periodic
compaction merges the changed partitions into a snapshot and leaves the others untouched::

    changes/<batch>/part=<name>      rows changed by one batch
    snapshots/<batch>/part=<name>    a partition's rows as of that batch
    snapshots/<batch>/_parts         manifest of each partition's latest snapshot

A partition stored in a single directory is *compacted* and is read without a shuffle. Deltas up to
the latest snapshot, and snapshots not listed in its manifest, are no longer read and may be expired.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, rank

from viewledger.sources.filesystem import FileSystem, escape_glob
from viewledger.sources.frames import conform_to_schema, parse_schema, create_small_df
from viewledger.workspace import generate_unique_id

_MAX_CHANGE_FOLDERS = 256


@dataclass(frozen=True)
class KeyedTable:
    """A table in which a batch's rows replace all earlier rows with the same ``key``.

    ``part`` is a SQL expression over the key columns that gives a row's partition. If ``combine``
    is set, it merges a key's rows across all batches instead of keeping only the latest.
    ``internal`` declares columns exposed only to the writing job. ``compact_after`` is the
    minimum number of batches between automatic compactions.
    """

    path: str
    schema: str
    key: tuple[str, ...]
    part: str = "'all'"
    combine: Callable[[DataFrame], DataFrame] | None = None
    internal: str | None = None
    compact_after: int = 8

    def read(
        self, spark: SparkSession, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the current rows, scanning only the given ``partitions`` (all by default)."""
        visible_df = self._current(spark, partitions).filter("visible")
        return visible_df.select(parse_schema(self.schema).names)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the keys' latest rows, including tombstones, scanning only their partitions."""
        partition_rows = keys_df.selectExpr(f"string({self.part})").distinct().collect()
        return self._current(
            keys_df.sparkSession,
            [partition for (partition,) in partition_rows],
            keys_df,
        )

    def changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Return the rows written by one batch, including tombstones."""
        return self._scan(spark, self._parts_in(spark, f"changes/{batch_id}").values())

    def parts(self, spark: SparkSession) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self._folders(spark))

    def upsert(
        self, df: DataFrame, batch_id: int, visible: Column | None = None
    ) -> None:
        """Upsert one batch. Rows that are not ``visible`` are tombstones that delete their key.

        Replaying the latest batch, as a restarted stream does, is idempotent.
        """
        spark = df.sparkSession
        latest_batch_id = max(self._batches(spark, "changes"), default=-1)
        if batch_id < latest_batch_id:
            raise ValueError(
                f"{self.path} is at batch {latest_batch_id}; it belongs to another checkpoint."
            )
        if batch_id == latest_batch_id:
            # Spark commits a batch's state only if its rows are consumed.
            df.write.format("noop").mode("append").save()
        else:
            flagged_df = df.withColumn(
                "visible", lit(True) if visible is None else visible
            )
            staging_path = self._stage(flagged_df, batch_id)
            FileSystem(spark, self.path).move(
                staging_path, f"{self.path}/changes/{batch_id}"
            )
        if self._is_compaction_due(spark):
            self.settle(spark)

    def settle(self, spark: SparkSession) -> None:
        """Compact partitions that span multiple directories, so reads need no merge."""
        partition_dirs = self._folders(spark)
        uncompacted = [
            partition for partition, dirs in partition_dirs.items() if len(dirs) > 1
        ]
        if not (batch_ids := self._recent_batches(spark)):
            return
        fs = FileSystem(spark, self.path)
        snapshot_dir = f"snapshots/{batch_ids[-1]}"
        staging_path = self._stage(self._current(spark, uncompacted), batch_ids[-1])
        manifest = {partition: dirs[0] for partition, dirs in partition_dirs.items()}
        manifest |= {
            partition: f"{snapshot_dir}/part={partition}" for partition in uncompacted
        }
        fs.write_text(f"{staging_path}/_parts", json.dumps(manifest))
        fs.move(staging_path, f"{self.path}/{snapshot_dir}")

    @property
    def _stored_schema(self) -> str:
        ddl_fragments = self.schema, self.internal, "visible boolean, batch bigint"
        return ", ".join(filter(None, ddl_fragments))

    def _batches(self, spark: SparkSession, subdir: str) -> list[int]:
        return sorted(
            map(int, FileSystem(spark, self.path).names(f"{self.path}/{subdir}"))
        )

    def _recent_batches(self, spark: SparkSession) -> list[int]:
        snapshot_id = max(self._batches(spark, "snapshots"), default=-1)
        return [
            batch_id
            for batch_id in self._batches(spark, "changes")
            if batch_id > snapshot_id
        ]

    def _parts_in(self, spark: SparkSession, directory: str) -> dict[str, str]:
        names = FileSystem(spark, self.path).names(f"{self.path}/{directory}")
        return {name.removeprefix("part="): f"{directory}/{name}" for name in names}

    def _folders(self, spark: SparkSession) -> dict[str, list[str]]:
        """Map each partition to its data directories, oldest first."""
        layers = [
            self._parts_in(spark, f"changes/{batch_id}")
            for batch_id in self._recent_batches(spark)
        ]
        for snapshot_id in self._batches(spark, "snapshots")[-1:]:
            manifest_path = f"{self.path}/snapshots/{snapshot_id}/_parts"
            layers.insert(
                0, json.loads(FileSystem(spark, self.path).read_text(manifest_path))
            )
        partition_dirs = defaultdict(list)
        for layer in layers:
            for partition, directory in layer.items():
                partition_dirs[partition].append(directory)
        return partition_dirs

    def _scan(self, spark: SparkSession, directories: Iterable[str]) -> DataFrame:
        if not (
            paths := [
                escape_glob(f"{self.path}/{directory}") for directory in directories
            ]
        ):
            return create_small_df(spark, [], self._stored_schema)
        return spark.read.schema(self._stored_schema).parquet(*paths)

    def _current(
        self,
        spark: SparkSession,
        partitions: Iterable[str] | None,
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        def scan(directories: Iterable[str]) -> DataFrame:
            df = self._scan(spark, directories)
            return (
                df if keys_df is None else df.join(keys_df, list(self.key), "left_semi")
            )

        partition_dirs = self._folders(spark)
        selected_dirs = [
            partition_dirs[name]
            for name in (list(partition_dirs) if partitions is None else partitions)
        ]
        compacted_df = scan(dirs[0] for dirs in selected_dirs if len(dirs) == 1).drop(
            "batch"
        )
        if not (
            dirs_to_merge := [
                directory
                for dirs in selected_dirs
                if len(dirs) > 1
                for directory in dirs
            ]
        ):
            return compacted_df
        if self.combine:
            merged_df = conform_to_schema(
                self.combine(scan(dirs_to_merge)), self.schema
            )
            return compacted_df.unionByName(merged_df.withColumn("visible", lit(True)))
        version_rank = rank().over(Window.partitionBy(*self.key).orderBy(desc("batch")))
        latest_df = (
            scan(dirs_to_merge).withColumn("age", version_rank).filter("age = 1")
        )
        return compacted_df.unionByName(latest_df.drop("age", "batch"))

    def _is_compaction_due(self, spark: SparkSession) -> bool:
        """Defer compaction until deltas reach their base size, to limit write amplification."""
        num_batches = len(self._recent_batches(spark))
        if num_batches < self.compact_after:
            return False
        fs, excess_bytes = FileSystem(spark, self.path), 0
        for base_dir, *delta_dirs in self._folders(spark).values():
            if delta_dirs:
                excess_bytes += sum(
                    fs.size(f"{self.path}/{directory}") for directory in delta_dirs
                )
                excess_bytes -= fs.size(f"{self.path}/{base_dir}")
        return excess_bytes >= 0 or num_batches >= _MAX_CHANGE_FOLDERS

    def _stage(self, df: DataFrame, batch_id: int) -> str:
        staging_path = f"{self.path}/_staging/{generate_unique_id()}"
        output_df = conform_to_schema(
            df.withColumn("batch", lit(batch_id)), self._stored_schema
        )
        output_df.withColumn("part", expr(self.part)).write.parquet(
            staging_path, partitionBy="part"
        )
        return staging_path
