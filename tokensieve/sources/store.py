"""Versioned Parquet tables with atomic multi-table commits.

Every write is an ordinary Spark write to a new folder. A small JSON manifest lists the folders that make up each
table, and creating that file commits them all atomically. Nothing is overwritten, so a job that fails partway leaves
the last committed version readable.

Upserts and deletes are merge-on-read: only changed rows are written, and they supersede older rows with the same key
at read time. Similarly sized folders are compacted periodically, so each row is rewritten a logarithmic number of times.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct
from pyspark.sql.types import StructType

from tokensieve.schemas import EXPORTED_TABLES, TABLES, TEXT
from tokensieve.sources.folders import Folder, OwnedFolder, literally
from tokensieve.sources.scratch import materialize, scratch_scope, get_shared_folder

# Compact the newest folders once there are this many and the largest is at most a quarter of their total size.
MERGED_FOLDERS = 8
# Retain a superseded folder for this many more versions, since readers may still be using it.
RETAINED_VERSIONS = 3

# Whether a row supersedes older rows with its key: null for a plain append, "upsert", or "delete" for a tombstone.
CHANGE_TYPE_COLUMN = "_change"
# Write sequence number, encoded in each folder's name so Spark reads it as a partition column. Increases with every write.
WRITE = "write"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a committed table from ``folder``, falling back to ``<name>.parquet`` with its declared schema."""
    store = Store(spark, folder)
    return (
        store.read(name)
        if store.has(name)
        else read_files(spark, name, [export_path(folder, name)])
    )


def read_files(spark: SparkSession, name: str, paths: Sequence[str]) -> DataFrame:
    """Read the given Parquet files with the table's declared schema."""
    schema = TABLES[name].schema
    return (
        spark.read.schema(schema).parquet(*map(literally, paths))
        if paths
        else create_empty_df(spark, schema)
    )


def export_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one built from a Python list."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(row_type.toNullable()).alias("row"))
        .select("row.*")
    )


class Store:
    """A versioned table store at ``root``, supporting one writer at a time and any number of readers.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``. Exported tables not yet in the store are read
    from the ``seed`` folder, so the first run bootstraps from an export and later runs continue from its output.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, seed: str | None = None
    ):
        self.spark = spark
        self._folder = Folder(
            spark, root or f"{get_shared_folder(spark)}/output-{uuid4().hex}"
        )
        self._seed = seed
        # Maps each (table, write folder, partition) written by this instance to the last version that referenced it.
        self._last_used: dict[tuple[str, OwnedFolder, str], int] = {}
        self._load()

    @property
    def root(self) -> str:
        return self._folder.path

    def has(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's current data folders, oldest first."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._tables[name]["folders"]
        ]

    def superseded_folders(self) -> list[str]:
        """List folders that no current table references. The store's owner must clean up those from earlier runs."""
        unreferenced = []
        for name, table in self._tables.items():
            folders = Folder(self.spark, f"{self.root}/{name}").subfolders(
                1 + len(table["partition_by"])
            )
            unreferenced += [
                f"{self.root}/{name}/{folder}"
                for folder in folders
                if folder not in table["folders"]
            ]
        return unreferenced

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. If it was never written or seeded, return it empty, with ``schema`` or its declared schema."""
        if self._is_seeded(name):
            return read_table(self.spark, self._seed, name)
        if not self.has(name):
            return create_empty_df(self.spark, schema or TABLES[name].schema)
        return _drop_tombstones(
            self._current_rows(name, list(self._tables[name]["folders"]))
        )

    def read_highest(self, name: str, column: str) -> DataFrame:
        """Read a subset of the table that includes every row with the maximum value of ``column``.

        Rows in the newest folder are never superseded, so rows below its maximum can skip the join against tombstones.
        """
        df = self.read(name)
        if not self.has(name) or not self._tables[name]["keys"]:
            return df
        latest_df = _drop_tombstones(
            self._current_rows(name, list(self._tables[name]["folders"])[-1:])
        )
        lower_bound = latest_df.agg(F.max(column)).first()[0]
        return df if lower_bound is None else df.where(col(column) >= lower_bound)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes and ``marks`` atomically, or roll back if it raises. Reads see its earlier writes."""
        try:
            yield
            manifest = {
                "tables": self._tables,
                "marks": self.marks,
                "writes": self._writes,
            }
            self._folder.create_file(
                _manifest_name(self.version + 1), json.dumps(manifest).encode()
            )
        finally:
            self._load()
        self.expire(RETAINED_VERSIONS)

    def apply_once(
        self, writer_id: str, batch_id: int, step: Callable[[], object]
    ) -> bool:
        """Run ``step`` in a transaction unless the writer has committed this or a later batch. Return whether it ran."""
        if writer_id in self.marks and self.marks[writer_id] >= batch_id:
            return False
        with scratch_scope(), self.transaction():
            step()
            self.marks[writer_id] = batch_id
        return True

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite the table, or only the partitions present in ``df``, and return the updated table."""
        df = _select_declared_columns(name, df)
        table = self._declare(name, df, partition_by, file_format)
        new_folders = self._write(name, df)
        replaced_partitions = {_partition_of(folder) for folder in new_folders}
        retained_folders = {
            folder: size
            for folder, size in table["folders"].items()
            if _partition_of(folder) not in replaced_partitions
        }
        table.update(folders=retained_folders | new_folders, keys=[])
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Append ``df`` and return the updated table."""
        df = _select_declared_columns(name, df)
        if self._is_seeded(name):
            return self.replace(name, self.read(name).unionByName(df))
        self._declare(name, df, partition_by, file_format)
        return self._add(name, df)

    def insert_missing(self, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        """Insert the rows whose key is not in the table yet, and return the updated table."""
        return self.append(
            name,
            df.join(self.read(name, df.schema), keys, "left_anti").select(*df.columns),
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: list[str],
        deletes_df: DataFrame | None = None,
    ) -> DataFrame:
        """Delete the keys in ``deletes_df``, if given, upsert ``df`` on ``keys``, and return the updated table."""
        return self._change(name, df, "upsert", keys, deletes_df)

    def delete_and_append(
        self, name: str, deletes_df: DataFrame, df: DataFrame
    ) -> DataFrame:
        """Delete rows matching ``deletes_df`` on all of its columns, append ``df``, and return the updated table."""
        return self._change(name, df, None, deletes_df.columns, deletes_df)

    def rewind(self, names: Sequence[str], version: int) -> None:
        """Roll the named tables back to ``version``. That version's data folders must still exist."""
        snapshot = self._manifest(version).get("tables", {})
        self._tables = {
            name: table for name, table in self._tables.items() if name not in names
        }
        self._tables |= {
            name: table for name, table in snapshot.items() if name in names
        }

    def expire(self, kept_versions: int) -> None:
        """Delete folders written by this instance that were superseded more than ``kept_versions`` versions ago."""
        for folder_key in list(self._last_used):
            name, write_folder, partition = folder_key
            if (
                self.has(name)
                and _folder_name(write_folder, partition)
                in self._tables[name]["folders"]
            ):
                self._last_used[folder_key] = self.version
            elif self._last_used[folder_key] < self.version - kept_versions:
                write_folder.remove(partition)
                del self._last_used[folder_key]

    def _change(
        self,
        name: str,
        df: DataFrame,
        change_type: str | None,
        keys: list[str],
        deletes_df: DataFrame | None,
    ) -> DataFrame:
        df = _select_declared_columns(name, df)
        if self._is_seeded(name) or (
            self.has(name) and self._tables[name]["keys"] not in ([], keys)
        ):
            df = materialize(df) if change_type else df
            existing_df = self.read(name)
            for superseding_df in (
                candidate
                for candidate in (df if change_type else None, deletes_df)
                if candidate is not None
            ):
                existing_df = existing_df.join(
                    superseding_df.select(struct(*keys).alias("_key")),
                    _matches_key(keys),
                    "left_anti",
                )
            return self.replace(name, existing_df.unionByName(df))
        if not self.has(name):
            return self.replace(name, df)
        changes_df = df.withColumn(CHANGE_TYPE_COLUMN, lit(change_type).cast(TEXT))
        if deletes_df is not None:
            changes_df = changes_df.unionByName(
                deletes_df.select(*keys, lit("delete").alias(CHANGE_TYPE_COLUMN)), True
            )
        self._tables[name]["keys"] = keys
        return self._add(name, changes_df)

    def _add(self, name: str, df: DataFrame) -> DataFrame:
        table = self._tables[name]
        new_folders = self._write(name, df)
        table["folders"] |= new_folders
        for partition in map(_partition_of, new_folders):
            folder_sizes = {
                folder: size
                for folder, size in table["folders"].items()
                if _partition_of(folder) == partition
            }
            if folders_to_compact := _select_for_compaction(folder_sizes):
                current_df = self._current_rows(name, folders_to_compact)
                compacted_folders = self._write(
                    name,
                    (
                        _drop_tombstones(current_df)
                        if len(folders_to_compact) == len(folder_sizes)
                        else current_df
                    ),
                )
                table["folders"] = {
                    folder: size
                    for folder, size in table["folders"].items()
                    if folder not in folders_to_compact
                }
                table["folders"] |= compacted_folders
        return self.read(name)

    def _current_rows(self, name: str, folders: list[str]) -> DataFrame:
        """Read the rows and tombstones in ``folders``, excluding those superseded in a later one of these folders."""
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        keys = table["keys"]
        if not folders:
            return create_empty_df(self.spark, schema)
        schema = (schema.add(CHANGE_TYPE_COLUMN, TEXT) if keys else schema).add(
            WRITE, TEXT
        )
        paths = [literally(f"{self.root}/{name}/{folder}") for folder in folders]
        reader = (
            self.spark.read.format(table["format"])
            .schema(schema)
            .option("basePath", f"{self.root}/{name}")
        )
        df = reader.load(paths).select(*schema.names)
        if keys and len(paths) > 1:
            changes_df = reader.load(paths[1:]).where(isnotnull(CHANGE_TYPE_COLUMN))
            latest_writes_df = changes_df.groupBy(struct(*keys).alias("_key")).agg(
                F.max(WRITE).alias("_latest")
            )
            df = df.join(
                latest_writes_df,
                _matches_key(keys) & (col(WRITE) < col("_latest")),
                "left_anti",
            )
        return df.drop(WRITE)

    def _declare(
        self, name: str, df: DataFrame, partition_by: Sequence[str], file_format: str
    ) -> dict:
        table = self._tables.setdefault(name, {"folders": {}, "keys": []})
        table.update(
            schema=df.schema.jsonValue(),
            format=file_format,
            partition_by=list(partition_by),
        )
        return table

    def _write(self, name: str, df: DataFrame) -> dict[str, int]:
        """Write ``df`` to a new folder, and return the size of that folder, or of each partition, keyed by relative path."""
        table, self._writes = self._tables[name], self._writes + 1
        write_folder = OwnedFolder(
            self.spark, f"{self.root}/{name}", f"{WRITE}=w{self._writes:012d}"
        )
        df.write.save(
            write_folder.path, table["format"], "append", table["partition_by"]
        )
        partitions = write_folder.subfolders(len(table["partition_by"]))
        self._last_used |= {
            (name, write_folder, partition): self.version for partition in partitions
        }
        return {
            _folder_name(write_folder, partition): write_folder.size(partition)
            for partition in partitions
        }

    def _load(self) -> None:
        self.version = self._latest_version()
        manifest = self._manifest(self.version)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._writes: int = manifest.get("writes", 0)
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def _manifest(self, version: int) -> dict:
        return (
            json.loads(self._folder.read_text(_manifest_name(version)))
            if version
            else {}
        )

    def _latest_version(self) -> int:
        """Find the latest version by galloping search. Versions are consecutive, so no full listing is needed."""
        version, stride = 0, 1
        while stride:
            if self._folder.has(_manifest_name(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _is_seeded(self, name: str) -> bool:
        return self._seed is not None and name in EXPORTED_TABLES and not self.has(name)


def _select_for_compaction(folder_sizes: dict[str, int]) -> list[str]:
    for start in range(len(folder_sizes) - MERGED_FOLDERS + 1):
        candidate_sizes = list(folder_sizes.values())[start:]
        if max(candidate_sizes) * MERGED_FOLDERS <= 2 * sum(candidate_sizes):
            return list(folder_sizes)[start:]
    return []


def _matches_key(keys: list[str]) -> Column:
    """Build a null-safe join condition by comparing the keys as a struct."""
    return struct(*keys) == col("_key")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.where(~col(CHANGE_TYPE_COLUMN).eqNullSafe("delete")).drop(CHANGE_TYPE_COLUMN)
        if CHANGE_TYPE_COLUMN in df.columns
        else df
    )


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _folder_name(write_folder: OwnedFolder, partition: str) -> str:
    return f"{write_folder.name}/{partition}".removesuffix("/")


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    """Select the table's declared columns, if it has a declared schema, dropping any intermediate columns."""
    return df.select(*TABLES[name].columns) if name in TABLES else df
