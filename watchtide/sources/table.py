"""Partitioned Parquet tables with idempotent writes.

Spark writes each change to a hidden staging directory. A commit manifest then records the files to add and
remove, and the files are moved. A change that fails before its manifest is written leaves the table unchanged;
one that fails later is rolled forward by the next writer. Manifests of changes with an id are retained, so
a retry, such as a replayed micro-batch, is a no-op. Any engine can read the directory as plain Parquet;
``read`` is only required for a consistent view while files are being moved.

Superseded files are deleted only if the current process wrote them. All others are archived under ``_retired``.
"""

import json
import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtide.schema import Columns, to_ddl
from watchtide.session import cached
from watchtide.sources.files import (
    Folder,
    generate_unique_name,
    is_own,
    map_paths,
    process_scoped_name,
)

log = logging.getLogger(__name__)

# The id is used as the manifest file name, so it must not be a path or a hidden file name.
_CHANGE_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column name used in paths and the SQL expression that computes its value."""

    name: str
    expression: str


def partition_by_day(column: str, name: str = "day") -> Partitioning:
    """Partition by the date of a column."""
    return Partitioning(name, f"CAST(`{column}` AS DATE)")


def partition_by_hash(column: str, num_buckets: int) -> Partitioning:
    """Hash-partition by a key column into a fixed number of buckets."""
    return Partitioning("bucket", f"pmod(xxhash64(`{column}`), {num_buckets})")


@dataclass(frozen=True)
class Layout:
    """A table's schema, sort order within each file, and partition spec."""

    columns: Columns
    order: Sequence[str] = ()
    partitioning: Partitioning | None = None

    def with_columns(self, **columns: str) -> "Layout":
        """Return a copy of this layout with additional columns."""
        return Layout({**self.columns, **columns}, self.order, self.partitioning)


class ParquetTable:
    """A path-based Parquet table. Partitions are identified by their value as a string, such as '2024-01-30'.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, layout: Layout):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.layout = layout

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Files added later are not included.

        A change is committed once its manifest is written, even if its files have not all been moved.
        """
        directories = (
            [""]
            if partitions is None
            else sorted({self._folder_of(value) for value in partitions})
        )
        manifests = self._pending_notes().values()
        staging_tables = (
            ParquetTable(self.spark, self.folder.path(manifest["staging"]), self.layout)
            for manifest in manifests
        )
        staged_dfs, existing_df = [
            table._read_folders(directories) for table in staging_tables
        ], self._read_folders(directories)
        if superseded := {
            file for manifest in manifests for file in manifest["superseded"]
        }:
            existing_df = self.read_files(
                [
                    file
                    for file in self.files_behind(existing_df)
                    if file not in superseded
                ]
            )
        return reduce(DataFrame.union, staged_dfs, existing_df)

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files or directories, relative to the table root."""
        columns = self.layout.columns
        if not paths:
            # Literal columns would be constant-folded out of join conditions, resulting in nested loop joins.
            return self.spark.range(0).selectExpr(
                f"inline(array(CAST(NULL AS struct<{to_ddl(columns)}>)))"
            )
        reader = self.spark.read.schema(to_ddl(columns))
        if self.layout.partitioning:
            reader = reader.option("basePath", self.folder.location)
        return reader.parquet(*map(self.folder.path, paths)).select(*columns)

    def partitions(self) -> list[str]:
        """List the partition values that have a directory."""
        return [name.partition("=")[2] for name in self.folder.names()]

    def files(self, partition: str) -> dict[str, int]:
        """Map a partition's data files, relative to the table root, to their sizes in bytes."""
        partition_dir = self._folder_of(partition)
        return {
            f"{partition_dir}/{name}": size
            for name, size in self.folder.sizes(partition_dir).items()
        }

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of the rows in ``df``."""
        partition_col = F.expr(self.layout.partitioning.expression).alias("value")
        return [
            value
            for (value,) in df.select(partition_col)
            .distinct()
            .selectExpr("CAST(value AS STRING)")
            .collect()
        ]

    def append(
        self, df: DataFrame, change_id: str | None = None, *, spread: bool = True
    ) -> None:
        """Append rows without modifying existing files.

        With ``spread=False``, the rows are not shuffled and each task writes a file per table partition it holds.
        """
        if not self.has_applied(change_id):
            self._apply(self._arranged(df, spread), [], change_id)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.recover()
        self.replace(self.read(), df)

    def replace(
        self,
        existing_df: DataFrame,
        df: DataFrame,
        change_id: str | None = None,
        *,
        spread: bool = True,
    ) -> None:
        """Replace ``existing_df``, a snapshot from ``read``, with ``df``. Files added since the snapshot are kept."""
        if not self.has_applied(change_id):
            self._apply(
                self._arranged(df, spread), self.files_behind(existing_df), change_id
            )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Upsert ``df``: rewrite the affected partitions by applying ``combine`` to their existing and new rows.

        The new rows may omit the columns that ``combine`` derives.
        """
        if self.has_applied(change_id):
            return
        with cached(df):
            if affected_partitions := self.partitions_of(df):
                existing_df = self.read(affected_partitions)
                self.replace(
                    existing_df,
                    combine(existing_df.unionByName(df, allowMissingColumns=True)),
                    change_id,
                )

    def files_behind(self, df: DataFrame) -> list[str]:
        """Return the input files of a snapshot from ``read``, relative to the table root."""
        depth = 2 if self.layout.partitioning else 1
        return sorted("/".join(uri.split("/")[-depth:]) for uri in df.inputFiles())

    def retire(self, files: Sequence[str]) -> None:
        """Remove files from the table, deleting those this process wrote and moving the rest to ``_retired``."""
        map_paths(self.folder.remove_own, [file for file in files if is_own(file)])
        map_paths(
            lambda file: self.folder.move(file, f"_retired/{file}"),
            [file for file in files if not is_own(file)],
        )

    def has_history(self) -> bool:
        """Return whether the table has been written through this class, rather than by another tool or not at all."""
        return self.folder.exists("_applied")

    def has_applied(self, change_id: str | None) -> bool:
        """Recover any interrupted commits, then return whether the change has been applied."""
        if change_id is not None and not _CHANGE_ID.fullmatch(change_id):
            raise ValueError(
                f"a change id must match {_CHANGE_ID.pattern}, which {change_id!r} does not"
            )
        self.recover()
        return change_id is not None and self.folder.exists(f"_applied/{change_id}")

    def recover(self) -> None:
        """Roll forward commits that were interrupted while their files were being moved."""
        for change_id, manifest in self._pending_notes().items():
            log.warning(
                "completing the interrupted change %s to %s",
                change_id,
                self.folder.location,
            )
            self._publish(change_id, **manifest)

    def retired_bytes(self) -> int:
        """Return the total size in bytes of the files archived under ``_retired``."""
        return self.folder.total_size("_retired")

    def _pending_notes(self) -> dict[str, dict]:
        return {
            name: json.loads(self.folder.read_text(f"_pending/{name}"))
            for name in self.folder.names("_pending")
        }

    def _read_folders(self, directories: Sequence[str]) -> DataFrame:
        return self.read_files(
            [name for name in directories if self.folder.exists(name)]
        )

    def _folder_of(self, partition: str) -> str:
        return f"{self.layout.partitioning.name}={partition}"

    def _arranged(self, df: DataFrame, spread: bool) -> DataFrame:
        """Cast to the table schema and, if partitioned, add the partition column and optionally rebalance by it."""
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.layout.columns.items()
            )
        )
        partitioning = self.layout.partitioning
        if not partitioning:
            return df
        df = df.withColumn(partitioning.name, F.expr(partitioning.expression))
        # Rebalancing writes one file per small partition and lets AQE split the large ones.
        return df.hint("rebalance", partitioning.name) if spread else df

    def _stage(self, prepared_df: DataFrame, location: str) -> None:
        """Write prepared rows in the layout's sort order to a staging location hidden from readers."""
        partition_cols = (
            [self.layout.partitioning.name] if self.layout.partitioning else []
        )
        if self.layout.order:
            prepared_df = prepared_df.sortWithinPartitions(
                *partition_cols, *self.layout.order
            )
        prepared_df.write.partitionBy(*partition_cols).option(
            "mapreduce.output.basename", process_scoped_name("part")
        ).parquet(location)

    def _apply(
        self, prepared_df: DataFrame, superseded: list[str], change_id: str | None
    ) -> None:
        attempt_id = generate_unique_name("change")
        staging = f"_staging/{attempt_id}"
        change_id = change_id or attempt_id
        self._stage(prepared_df, self.folder.path(staging))
        if not all(map_paths(self.folder.exists, superseded)):
            self.folder.remove_own(staging)
            raise RuntimeError(
                f"another writer has replaced the same files of {self.folder.location}"
            )
        self.folder.write_text(
            f"_pending/{change_id}",
            json.dumps({"staging": staging, "superseded": superseded}),
        )
        self._publish(change_id, staging, superseded)
        self.folder.remove_own(staging)
        if change_id == attempt_id:
            self.folder.remove_own(f"_applied/{attempt_id}")

    def _publish(self, change_id: str, staging: str, superseded: list[str]) -> None:
        if not self.folder.exists(staging):
            raise FileNotFoundError(
                f"the rows of change {change_id} are no longer in {self.folder.path(staging)}"
            )
        staged_paths = []
        for entry in self.folder.names(staging):
            # Move new partitions as whole directories; for existing partitions, move the individual files.
            partition_exists = self.layout.partitioning and self.folder.exists(entry)
            staged_paths += (
                [f"{entry}/{file}" for file in self.folder.names(f"{staging}/{entry}")]
                if partition_exists
                else [entry]
            )
        map_paths(
            lambda path: self.folder.move(f"{staging}/{path}", path), staged_paths
        )
        self.retire(superseded)
        self.folder.move(f"_pending/{change_id}", f"_applied/{change_id}")
