"""A warehouse of named Parquet tables with atomic multi-table commits.

Jobs only ever write new folders. A *release* is a small numbered JSON manifest that lists the folders
of every table, and readers use the latest one. A job that fails midway therefore has no visible
effect, and files are never deleted while they are being read.

    <root>/<table>/<write id>/...            data
    <root>/_releases/<target>/<number>.json  release manifest for a target
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from copy import deepcopy
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.concurrency import run_concurrently
from starmart.operators.joins import null_safe_join
from starmart.operators.reshape import create_literal_df, union_all
from starmart.operators.sizing import small_file_splits
from starmart.operators.skew import repartition_for_write
from starmart.sources.files import Folder
from starmart.sources.inputs import Tables
from starmart.sources.scratch import COMPRESSION, checkpoint, create_scratch_folder

# Compaction triggers at this many folders in a size tier. All folders under a megabyte share a tier.
FOLDERS_PER_MERGE = 10
_SMALL_FOLDER_BYTES = 2**20

_PART = "part"
_UNPARTITIONED = "whole"


class Warehouse:
    """The tables under `root` as published to one `target`. Each target supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, target: str = "main"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = target
        self._releases = Folder(spark, f"{self.root}/_releases/{target}")
        self._last_seen = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def for_target(self, target: str) -> "Warehouse":
        """Return a warehouse over the same data for another target, with its own release history."""
        return Warehouse(self.spark, self.root, target)

    def latest(self) -> "Release":
        """Return the latest release: a consistent snapshot of the tables, empty if nothing is published yet."""
        number = self._last_seen or max(
            (int(name.removesuffix(".json")) for name in self._releases.names()),
            default=0,
        )
        while self._releases.has(_file_name(number + 1)):
            number += 1
        self._last_seen = number
        manifest = (
            json.loads(self._releases.read_text(_file_name(number)))
            if number
            else {"tables": {}, "notes": {}}
        )
        return Release(self, number, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest release."""
        return self.latest()[name]

    @contextmanager
    def update(self) -> Iterator["Release"]:
        """Yield a draft of the next release, and publish it if the block modifies it and succeeds.

        Raises `FileExistsError` if another job has published to this target concurrently.
        """
        draft = self.latest()
        original_state = deepcopy((draft.tables, draft.notes))
        yield draft
        if (draft.tables, draft.notes) != original_state:
            draft.number += 1
            manifest = json.dumps(
                {"tables": draft.tables, "notes": draft.notes}, indent=1
            )
            self._releases.add_text(_file_name(draft.number), manifest)

    def superseded_folders(self) -> list[str]:
        """List data folders that no target's latest release references, for a retention job to expire by age."""
        targets = Folder(self.spark, f"{self.root}/_releases").names()
        releases = [self.for_target(target).latest() for target in targets]
        in_use = {
            folder
            for release in releases
            for name in release
            for folder in release.folders(name)
        }
        in_use_parents = {folder.rpartition("/")[0] for folder in in_use}

        def list_children(folder: str) -> list[str]:
            return [f"{folder}/{name}" for name in Folder(self.spark, folder).names()]

        write_paths = [
            path
            for table_path in list_children(self.root)
            for path in list_children(table_path)
        ]
        candidates = [
            folder
            for path in write_paths
            for folder in (list_children(path) if path in in_use_parents else [path])
        ]
        return [folder for folder in candidates if folder not in in_use]


class Release(Tables):
    """A snapshot of tables by name, plus `notes` metadata in which jobs record their progress.

    A table may be partitioned by an integer SQL expression, such as its month, so that a change
    rewrites only the affected partitions (`parts`).
    """

    def __init__(self, warehouse: Warehouse, number: int, tables: dict, notes: dict):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self.number = number
        self.tables = tables
        self.notes = notes
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.read_parts(name, self.tables[name]["parts"])

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def folders(self, name: str) -> list[str]:
        """List a table's data folders, for tools that read the Parquet files directly."""
        return [
            f"{self.root}/{folder}"
            for folders in self.tables[name]["parts"].values()
            for folder in folders
        ]

    def parts(self, name: str) -> list[str]:
        """List a table's partitions."""
        return list(self.tables[name]["parts"])

    def layout(self, name: str) -> dict:
        """Return a table's partitioning and sort order as keyword arguments for `append`."""
        return {key: self.tables[name][key] for key in ("parted_by", "sorted_by")}

    def read_parts(self, name: str, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions of a table without opening any other files."""
        partition_folders = self.tables[name]["parts"]
        return self._scan(
            name,
            [
                folder
                for partition in partitions
                for folder in partition_folders.get(partition, [])
            ],
        )

    def parts_of(self, name: str, rows: DataFrame) -> list[str]:
        """Return the table partitions that `rows` belong to."""
        partition_expr = self.tables[name]["parted_by"]
        if partition_expr is None:
            return [] if rows.isEmpty() else [_UNPARTITIONED]
        return sorted(
            str(row[0]) for row in rows.selectExpr(partition_expr).distinct().collect()
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        parted_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with `rows` and return a DataFrame over the written files."""
        self.drop(name)
        return self.append(name, rows, parted_by, sorted_by)

    def project(self, name: str, source: str, columns: Sequence[str]) -> None:
        """Create a table as a zero-copy projection of the current snapshot of `source`."""
        table = deepcopy(self.tables[source])
        self.tables[name] = table | {
            "columns": {column: table["columns"][column] for column in columns}
        }

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def drop(self, *names: str) -> None:
        """Remove tables from this release if they exist. Their data files are not deleted."""
        for name in names:
            self.tables.pop(name, None)

    def append(
        self,
        name: str,
        rows: DataFrame,
        parted_by: str | None = None,
        sorted_by: Sequence[str] = (),
        in_place: bool = False,
    ) -> DataFrame:
        """Append `rows` and return them as written. The partitioning and sort order apply only to a new table.

        Set `in_place` to skip the shuffle when the rows are already clustered by partition.
        """
        self._register(name, rows.schema, {}, parted_by, sorted_by)
        return self._add(name, self._placed(name, rows, gathered=not in_place))

    def rewrite(
        self,
        name: str,
        partitions: Sequence[str],
        rows: DataFrame,
        in_place: DataFrame | None = None,
    ) -> None:
        """Overwrite the given partitions with `rows`, dropping any partition left empty.

        `in_place` holds additional rows that are still distributed as `read_parts` returned them, so need no shuffle.
        They are read in small splits because each task sorts its entire input.
        """
        if partitions:
            for partition in partitions:
                self.tables[name]["parts"].pop(partition, None)
            in_place_dfs = (
                []
                if in_place is None
                else [self._placed(name, in_place, gathered=False)]
            )
            with small_file_splits(self.spark) if in_place_dfs else nullcontext():
                self._add(
                    name,
                    union_all(
                        [*in_place_dfs, self._placed(name, rows, gathered=True)],
                        fill=True,
                    ),
                )

    def compact(self, name: str) -> None:
        """Run size-tiered compaction per partition. Merging only similar-sized folders limits write amplification."""
        partitions = self.tables[name]["parts"]
        to_merge = {}
        for partition, folders in partitions.items():
            tiers = defaultdict(list)
            for folder in folders if len(folders) >= FOLDERS_PER_MERGE else ():
                size = max(
                    Folder(self.spark, f"{self.root}/{folder}").size(),
                    _SMALL_FOLDER_BYTES,
                )
                tiers[int(math.log(size, FOLDERS_PER_MERGE))].append(folder)
            to_merge |= {
                folder: partition
                for tier in tiers.values()
                if len(tier) >= FOLDERS_PER_MERGE
                for folder in tier
            }
        if to_merge:
            for folder, partition in to_merge.items():
                partitions[partition].remove(folder)
            self._add(
                name,
                self._placed(name, self._scan(name, list(to_merge)), gathered=True),
            )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        parted_by: str | None = None,
    ) -> None:
        """Insert `rows`, replacing existing rows with the same keys. The keys must determine the partition."""
        self._register(name, rows.schema, {}, parted_by)
        rows = checkpoint(rows)
        partitions = self.parts_of(name, rows)
        unmatched_df = null_safe_join(
            self.read_parts(name, partitions), rows.select(*keys), keys, "left_anti"
        )
        self.rewrite(name, partitions, unmatched_df.unionByName(rows))

    def append_routed(
        self, rows: DataFrame, route: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named by `route` in a single pass, keeping that table's `columns`."""
        tables_by_column = {
            column: [name for name in columns if column in columns[name]]
            for column in rows.columns
        }
        masked_cols = [
            F.when(F.col(_PART).isin(names), F.col(column)).alias(column)
            for column, names in tables_by_column.items()
            if names
        ]
        routed_df = rows.withColumn(_PART, route).select(_PART, *masked_cols)
        new_folders = self._write_parts(f"{'-'.join(columns)}/{uuid4().hex}", routed_df)
        for name, table_cols in columns.items():
            self._register(
                name,
                rows.select(*table_cols).schema,
                {_UNPARTITIONED: new_folders[name]} if name in new_folders else {},
            )

    def export(self, name: str, rows: DataFrame, partition_cols: Sequence[str]) -> None:
        """Overwrite a table as one directory tree with Hive-style (`column=value`) partitioning on `partition_cols`."""
        folder = f"{name}/{uuid4().hex}"
        rows.write.partitionBy(*partition_cols).parquet(
            f"{self.root}/{folder}", compression=COMPRESSION
        )
        self.drop(name)
        self._register(name, rows.schema, {_UNPARTITIONED: folder})

    def _placed(self, name: str, rows: DataFrame, gathered: bool) -> DataFrame:
        """For a partitioned table, add the partition column and, if `gathered` is set, repartition by it."""
        if (partition_expr := self.tables[name]["parted_by"]) is None:
            return rows
        rows = rows.withColumn(_PART, F.expr(partition_expr))
        return repartition_for_write(rows, [_PART]) if gathered else rows

    def _add(self, name: str, df: DataFrame) -> DataFrame:
        table = self.tables[name]
        folder = f"{name}/{uuid4().hex}"
        if table["parted_by"] is None:
            df.write.parquet(f"{self.root}/{folder}", compression=COMPRESSION)
            new_folders = {_UNPARTITIONED: folder}
            schema = df.schema
        else:
            sorted_df = df.sortWithinPartitions(_PART, *table.get("sorted_by", ()))
            new_folders = self._write_parts(folder, sorted_df)
            schema = df.drop(_PART).schema
        self._register(name, schema, new_folders)
        return self._scan(name, list(new_folders.values()))

    def _write_parts(self, folder: str, rows: DataFrame) -> dict[str, str]:
        rows.write.partitionBy(_PART).parquet(
            f"{self.root}/{folder}", compression=COMPRESSION
        )
        names = Folder(self.spark, f"{self.root}/{folder}").names()
        return {name.removeprefix(f"{_PART}="): f"{folder}/{name}" for name in names}

    def _register(
        self,
        name: str,
        schema: StructType,
        new_folders: dict[str, str],
        parted_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> None:
        """Register new folders for a table and merge the schema. Columns missing from older folders read as null."""
        new_table = {
            "columns": {},
            "parted_by": parted_by,
            "sorted_by": list(sorted_by),
            "parts": {},
        }
        table = self.tables.setdefault(name, new_table)
        for field in schema:
            declared_type = table["columns"].setdefault(
                field.name, field.dataType.simpleString()
            )
            if declared_type != field.dataType.simpleString():
                raise TypeError(
                    f"{name}.{field.name} is {declared_type}, not {field.dataType.simpleString()}"
                )
        for partition, folder in new_folders.items():
            table["parts"].setdefault(partition, []).append(folder)

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        columns = self.tables[name]["columns"]
        schema = ", ".join(
            f"`{column}` {data_type}" for column, data_type in columns.items()
        )
        if not folders:
            return create_literal_df(self.spark, [], schema)
        # Data folders are immutable, so cache the scan to avoid listing their files again.
        cache_key = (schema, *sorted(folders))
        if cache_key not in self._scans:
            paths = [f"{self.root}/{folder}" for folder in folders]
            self._scans[cache_key] = (
                self.spark.read.schema(schema).parquet(*paths).select(*columns)
            )
        return self._scans[cache_key]


def _file_name(number: int) -> str:
    return f"{number:012d}.json"
