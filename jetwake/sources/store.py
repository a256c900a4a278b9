"""Parquet tables with staged writes and atomic commits.

Every write goes to a new folder. ``commit`` then records each table's folders in one small manifest file. A job that
crashes or fails validation therefore leaves the committed state unchanged, and multi-table updates are atomic.
Nothing is deleted: ``superseded`` lists the paths that a retention job can remove.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from jetwake.schemas import to_ddl
from jetwake.sources.files import Folder


@dataclass(frozen=True)
class Table:
    """The definition of a stored table. ``partition_by`` names a day or hour column determined by the key."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


class Store:
    """The tables under one folder, as of the latest commit plus this instance's writes. Supports a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Folder(spark, path)
        latest_commit = self._root.last_name("_commits/*.json")
        self.version = int(latest_commit.removesuffix(".json")) if latest_commit else 0
        manifest = (
            json.loads(self._root.read_text(f"_commits/{latest_commit}"))
            if latest_commit
            else {}
        )
        self._folders: dict[str, list[str]] = manifest.get("folders", {})
        self._loads: dict[str, int] = manifest.get("loads", {})

    def has(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return table.name in self._folders

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not change the result."""
        folders = self._folders.get(table.name, [])
        if partitions is not None:
            folders = _filter_partition_folders(folders, partitions)
        return self._scan(table, folders)

    def read_with_load_number(self, table: Table) -> DataFrame:
        """Read the table with a ``load_number`` column: 1 for the last full overwrite, incremented per later write."""
        return self._scan(table, self._folders.get(table.name, []), load_number="int")

    def append(self, table: Table, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Append rows and return them as stored. Set ``clustered`` if they are already clustered by partition."""
        return self.replace(table, df, [], clustered)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table or the given partitions, and return the written rows."""
        retained_folders, load_number = [], 1
        if partitions is not None:
            folders = self._folders.get(table.name, [])
            retained_folders = sorted(
                set(folders) - set(_filter_partition_folders(folders, partitions))
            )
            load_number += self._loads.get(table.name, 0)
        new_folders = self._write(
            table,
            df,
            f"load_number={load_number}/attempt=a{uuid.uuid4().hex[:12]}",
            clustered,
        )
        self._folders[table.name], self._loads[table.name] = (
            retained_folders + new_folders,
            load_number,
        )
        return self._scan(table, new_folders)

    def commit(self) -> None:
        """Atomically commit all pending writes. Fails if another job has committed since this store was opened."""
        manifest_json = json.dumps({"folders": self._folders, "loads": self._loads})
        self._root.publish_text(f"_commits/{self.version + 1:012d}.json", manifest_json)
        self.version += 1

    def folders(self, table_name: str) -> list[str]:
        """Return the paths of a table's current Parquet folders, for external readers."""
        return [
            f"{self._root.path}/{table_name}/{folder}"
            for folder in self._folders[table_name]
        ]

    def folders_per_partition(self, table: Table) -> Counter[str]:
        """Count the folders in each partition of a table."""
        return Counter(map(_parse_partition_value, self._folders.get(table.name, [])))

    def superseded(self) -> list[str]:
        """List unreferenced folders and old commit manifests. Call only while no job is writing to the store."""
        active_paths = {
            f"{table}/{folder}"
            for table, folders in self._folders.items()
            for folder in folders
        }
        active_ancestors = {
            str(parent)
            for folder in active_paths
            for parent in PurePosixPath(folder).parents
        }
        superseded_paths = [
            f"_commits/{name}" for name in self._root.names("_commits/*.json")[:-1]
        ]
        to_visit = list(self._folders)
        while to_visit:
            parent = to_visit.pop()
            children = {
                f"{parent}/{name}" for name in self._root.names(f"{parent}/*=*")
            } - active_paths
            to_visit += children & active_ancestors
            superseded_paths += children - active_ancestors
        return sorted(f"{self._root.path}/{folder}" for folder in superseded_paths)

    def _write(
        self, table: Table, df: DataFrame, folder: str, clustered: bool
    ) -> list[str]:
        path = f"{self._root.path}/{table.name}/{folder}"
        df = table.conform(df)
        if not table.partition_by:
            df.write.parquet(path)
            return [folder]
        # Rebalancing avoids small files while still splitting skewed partitions.
        df = df if clustered else df.hint("rebalance", table.partition_by)
        df.write.partitionBy(table.partition_by).parquet(path)
        return [
            f"{folder}/{name}"
            for name in self._root.names(
                f"{table.name}/{folder}/{table.partition_by}=*"
            )
        ]

    def _scan(
        self, table: Table, folders: list[str], **extra_partition_columns: str
    ) -> DataFrame:
        columns = {**table.columns, **extra_partition_columns}
        if not folders:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        base_path = f"{self._root.path}/{table.name}"
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*columns)


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the latest committed version of a table. Raises ``FileNotFoundError`` if the store has no commits."""
    store = Store(spark, path)
    if not store.version:
        raise FileNotFoundError(f"Nothing has been stored in {path}")
    return store.read(table)


def _filter_partition_folders(folders: list[str], partitions: Iterable) -> list[str]:
    partition_values = {str(value) for value in partitions}
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder) in partition_values
    ]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
