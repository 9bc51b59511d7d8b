"""A warehouse of named Parquet tables under one root directory, with atomic writes per table."""

import re
from collections.abc import Callable, Collection, Mapping
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillhouse.operators.upsert import upsert
from tillhouse.session import configure_session
from tillhouse.sources.files import NO_SUCCESS_FILE_OPTIONS, Files
from tillhouse.sources.versions import Version, VersionedFolder
from tillhouse.tables import Table

# Name of the single partition of an unpartitioned table.
DEFAULT_PARTITION = "all"
# Writes to more partitions than this, or from more attached files, rebalance by partition first.
SMALL_PARTITION_COUNT = 4

WRITE_OPTIONS = NO_SUCCESS_FILE_OPTIONS | {"compression": "zstd"}


def partition_name_expr(table: Table) -> Column:
    """Return an expression for the name of the partition that each row belongs to."""
    return (
        expr(table.partition).cast("string")
        if table.partition
        else lit(DEFAULT_PARTITION)
    )


def collect_partition_names(rows: DataFrame, table: Table) -> set[str]:
    """Collect the distinct names of the `table` partitions that `rows` belong to."""
    if table.partition is None:
        return {DEFAULT_PARTITION}
    return {
        name for (name,) in rows.select(partition_name_expr(table)).distinct().collect()
    }


class Warehouse:
    """Versioned tables stored under `root`, on any file system that Spark supports.

    All state is persisted under `root`, so a new process can resume where another stopped. This
    includes columns added and partitioning changed after a table was declared. A DataFrame is a
    snapshot of the version it was read from, because only `release` deletes files. Each table
    supports one writing job at a time.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        self._folders: dict[str, VersionedFolder] = {}
        self._publishing = Lock()

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned folder that stores the table or other state called `name`."""
        if name not in self._folders:
            self._folders.setdefault(
                name, VersionedFolder(self.spark, f"{self.root}/{name}")
            )
        return self._folders[name]

    def create(self, *tables: Table) -> None:
        """Create any missing tables as empty tables, leaving existing ones unchanged."""
        for table in tables:
            if not self.version(table):
                self.folder(table.name).publish(
                    Version(), {}, columns=table.columns, partition=table.partition
                )

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet files as a table. The files are never copied or modified."""
        fs = Files(self.spark, path)
        if not fs.exists(path):
            raise FileNotFoundError(path)
        if self.version(table):
            raise FileExistsError(f"{table.name} already exists in {self.root}")
        partition_paths = {DEFAULT_PARTITION: fs.absolute(path)}
        self.folder(table.name).publish(
            Version(), partition_paths, columns=table.columns, partition=None
        )

    def version(self, table: Table) -> int:
        """Return the version number, incremented by each write, or 0 if the table doesn't exist."""
        return self._latest(table).number

    def notes(self, table: Table) -> Mapping[str, Any]:
        """Return the custom metadata that writes have committed with the table."""
        return self._latest(table).properties.get("notes", {})

    def parts(self, table: Table) -> set[str]:
        """Return the names of the table's non-empty partitions."""
        table, version = self._open(table)
        if _matches_partition_layout(table, version):
            return set(version.folders)
        return collect_partition_names(self.read(table), table)

    def layout(self, table: Table) -> str | None:
        """Return the current partition expression, which `lay_out` may have changed."""
        return self._open(table)[0].partition

    def parts_for(self, table: Table, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that `rows` would be written to."""
        return collect_partition_names(rows, table.partitioned_by(self.layout(table)))

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally only some partitions. A missing table is empty."""
        table, version = self._open(table)
        can_prune = parts is not None and _matches_partition_layout(table, version)
        paths = [
            path
            for name, path in version.folders.items()
            if not can_prune or name in parts
        ]
        if not paths:
            return table.empty(self.spark)
        df = self.spark.read.schema(table.ddl).parquet(*paths)
        return (
            df
            if can_prune or parts is None
            else df.filter(partition_name_expr(table).isin(list(parts)))
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        notes: Mapping[str, Any] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the table, or only some partitions, with `rows`, which may be derived from it.

        A partition listed in `parts` that receives no rows is emptied. `notes` are small JSON
        values, such as a high-water mark, committed atomically with the rows. Set `gathered` if
        the rows are already clustered by partition, to avoid another shuffle.
        """
        declared_columns = table.columns.keys()
        table, base_version = self._open(table)
        if added_columns := table.columns.keys() - declared_columns:
            rows = rows.withColumns(
                {name: lit(None) for name in added_columns - set(rows.columns)}
            )
        rows = table.conform(rows)
        if parts is not None and not _matches_partition_layout(table, base_version):
            rows = (
                self.read(table)
                .filter(~partition_name_expr(table).isin(list(parts)))
                .unionByName(rows)
            )
            parts = None

        should_rebalance = not (
            gathered or self._is_small_write(table, base_version, parts)
        )
        partition_paths = self._write(table, rows, should_rebalance)
        if parts is not None and (
            unexpected_partitions := sorted(partition_paths.keys() - set(parts))
        ):
            raise ValueError(
                f"{table.name}: rows fall outside the replaced parts: {unexpected_partitions}"
            )
        with self._publishing:
            if parts is not None:
                base_version = self._rebased(table, base_version, parts)
                partition_paths |= {
                    name: path
                    for name, path in base_version.folders.items()
                    if name not in parts
                }
            self.folder(table.name).publish(
                base_version,
                partition_paths,
                columns=table.columns,
                partition=table.partition,
                notes={**base_version.properties.get("notes", {}), **(notes or {})},
            )

    def merge(
        self,
        table: Table,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> set[str]:
        """Overwrite the batch's partitions with `merge_fn(existing rows)`; return their names."""
        if not _matches_partition_layout(*self._open(table)):
            self.replace(table, merge_fn(self.read(table)))
            return self.parts(table)
        partitions = self.parts_for(table, batch_df)
        if partitions:
            self.replace(table, merge_fn(self.read(table, partitions)), partitions)
        return partitions

    def upsert(
        self,
        table: Table,
        batch_df: DataFrame,
        refresh: Collection[str] | None = None,
        version: str | None = None,
    ) -> None:
        """Upsert a batch by key into the affected partitions, using the `upsert` operator.

        If the write has to cluster its rows by partition, keys are matched in that same shuffle.
        """
        stored_table, base_version = self._open(table)
        partitions = (
            self.parts_for(table, batch_df)
            if _matches_partition_layout(stored_table, base_version)
            else None
        )
        if partitions is None or partitions:
            should_cluster = _is_partitioned_by_key(
                stored_table
            ) and not self._is_small_write(stored_table, base_version, partitions)
            cluster_by = partition_name_expr(stored_table) if should_cluster else None
            merged_df = upsert(
                self.read(table, partitions),
                batch_df,
                table.key,
                refresh,
                version,
                cluster_by,
            )
            self.replace(table, merged_df, partitions, gathered=should_cluster)

    def lay_out(self, table: Table, partition_expr: str) -> None:
        """Rewrite the table with a new partition expression, which later writes also use."""
        stored_table, base_version = self._open(table)
        partition_paths = self._write(
            stored_table.partitioned_by(partition_expr), self.read(table), gather=True
        )
        self.folder(table.name).publish(
            base_version,
            partition_paths,
            columns=stored_table.columns,
            partition=partition_expr,
        )

    def release(self, keep: int = 0) -> None:
        """Vacuum files this instance wrote and replaced, retaining each table's last `keep` writes.

        DataFrames read from the deleted versions become invalid. No other files are affected.
        """
        for folder in list(self._folders.values()):
            folder.release(keep)

    def _latest(self, table: Table) -> Version:
        return self.folder(table.name).latest()

    def _open(self, table: Table) -> tuple[Table, Version]:
        """Return the table with its stored schema and partitioning, and its latest version."""
        version = self._latest(table)
        properties = version.properties
        widened_table = table.widened(properties.get("columns", {}))
        return (
            widened_table.partitioned_by(
                properties.get("partition") or table.partition
            ),
            version,
        )

    def _rebased(
        self, table: Table, base_version: Version, parts: Collection[str]
    ) -> Version:
        """Return the latest version, or `base_version` if a concurrent write changed `parts`."""
        latest_version = self._latest(table)
        is_unchanged = all(
            latest_version.folders.get(name) == base_version.folders.get(name)
            for name in parts
        )
        return latest_version if is_unchanged else base_version

    def _is_small_write(
        self, table: Table, base_version: Version, parts: Collection[str] | None
    ) -> bool:
        if not _matches_partition_layout(table, base_version):
            return len(self.read(table).inputFiles()) <= SMALL_PARTITION_COUNT
        return parts is not None and len(parts) <= SMALL_PARTITION_COUNT

    def _write(self, table: Table, rows: DataFrame, gather: bool) -> dict[str, str]:
        """Write rows to a new, uncommitted directory and return the path of each partition."""
        folder = self.folder(table.name)
        path = folder.new_data_path()
        if table.partition is None:
            rows.write.options(**WRITE_OPTIONS).parquet(path)
            return {DEFAULT_PARTITION: path}
        rows = rows.withColumn("part", partition_name_expr(table))
        if gather:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            rows = rows.hint("rebalance", "part")
        rows.write.options(**WRITE_OPTIONS).partitionBy("part").parquet(path)
        return folder.files.partitions(path)


def _is_partitioned_by_key(table: Table) -> bool:
    """Return whether the table is partitioned by an expression that uses no non-key column."""
    partition_tokens = set(re.findall(r"\w+", (table.partition or "").lower()))
    non_key_columns = (name.lower() for name in table.columns if name not in table.key)
    return bool(partition_tokens) and partition_tokens.isdisjoint(non_key_columns)


def _matches_partition_layout(table: Table, version: Version) -> bool:
    """Return whether the stored folders match the table's partitioning. Attached files may not."""
    return not version.folders or version.properties["partition"] == table.partition
