"""A folder of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses data if a job fails midway and exposes partial writes to readers. Instead, a job
writes to new subfolders and then commits by adding a small index file that lists the current ones::

    <root>/_index/00000007.json
    <root>/measurements/00000007-3fa1c2d4/part=2024-03-01/*.parquet

Until the index file exists, readers and reruns see the previous snapshot. Nothing is ever deleted;
:meth:`TableFolder.unused_paths` lists the paths that a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow.errors import MissingDataError, WriteConflictError
from stationflow.sources.filesystem import SharedPath
from stationflow.sources.parquet import parquet_writer, read_parquet
from stationflow.toolkit.parallel import run_concurrently

_PARTITION_COLUMN = "part"
# Spark bin-packs files into scan tasks by compressed size, at most 32 per task by default. Capping the rows per file
# therefore bounds and balances the rows per task when a partition is rewritten without a shuffle.
_MAX_FILE_ROWS = 200_000


@dataclass(frozen=True)
class PartitionedRows:
    """Rows to write in partitions, such as months, so that later jobs rewrite only the affected partitions.

    ``part`` is the expression for each row's partition value. The rows overwrite the partitions in ``replaces``, or
    the entire table if it is None. Each file is sorted by ``order``.
    """

    rows: DataFrame
    part: Column
    replaces: Collection[str] | None = None
    order: Sequence[str] = ()


# The content to write for a table. A callable is evaluated concurrently with the other tables' writes, which helps when
# building its plan triggers Spark jobs. A list creates a new table from items with disjoint partitions, written concurrently.
TableContent = (
    DataFrame
    | PartitionedRows
    | Callable[[], DataFrame | PartitionedRows]
    | list["Content"]
)


def _parse_version(subfolder: str) -> int:
    return int(subfolder.split("/")[1].partition("-")[0])


class TableFolder:
    """A snapshot of the tables under ``root`` as of opening or this instance's last commit. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.version = self._latest_version()
        index = (
            json.loads(self._index_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = index.get("tables", {})
        self.notes: dict[str, Any] = index.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        return sorted(self._tables)

    def parts(self, name: str) -> Mapping[str, str]:
        """Return a mapping from each of the table's current partitions to its subfolder."""
        if name not in self:
            raise MissingDataError(f"{self.root} has no table '{name}'.")
        return self._tables[name]["parts"]

    def parts_written_after(self, name: str, other: str) -> set[str]:
        """Return the table's partitions that are newer than table ``other``, or all of them if ``other`` does not exist."""
        other_version = (
            max(map(_parse_version, self.parts(other).values()), default=0)
            if other in self
            else 0
        )
        return {
            part
            for part, subfolder in self.parts(name).items()
            if _parse_version(subfolder) > other_version
        }

    def paths(self, name: str, parts: Collection[str] | None = None) -> list[str]:
        """Return the table's current Parquet paths, optionally limited to the given partitions."""
        partition_paths = self.parts(name)
        return [
            f"{self.root}/{path}"
            for part, path in sorted(partition_paths.items())
            if parts is None or part in parts
        ]

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions without listing or opening the others."""
        paths = self.paths(name, parts)
        return read_parquet(
            self.spark, StructType.fromJson(self._tables[name]["schema"]), paths
        )

    def read_or_empty(
        self, name: str, like: DataFrame, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with the schema of ``like`` if the table does not exist."""
        return (
            self.read(name, parts)
            if name in self
            else read_parquet(self.spark, like.schema, [])
        )

    def commit(
        self, tables: Mapping[str, TableContent], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Write the tables concurrently, then commit them atomically with the ``notes`` metadata. Other tables are unchanged."""
        version = self.version + 1
        subfolder = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        writes = [
            partial(self._write, name, content, subfolder)
            for name, content in tables.items()
        ]
        table_entries = dict(zip(tables, run_concurrently(self.spark, *writes)))
        index = {
            "tables": {**self._tables, **table_entries},
            "notes": {**self.notes, **(notes or {})},
        }
        if not self._index_file(version).create_text(json.dumps(index)):
            raise WriteConflictError(
                f"Another job wrote to {self.root} meanwhile; nothing was changed. Run again."
            )
        self.version, self._tables, self.notes = (
            version,
            index["tables"],
            index["notes"],
        )

    def unused_paths(self) -> list[str]:
        """List folders that were superseded or orphaned by failed jobs. They can be deleted once no running job uses them."""
        unused = []
        for name in self.names:
            active_paths = set(self.paths(name))
            active_parents = {path.rpartition("/")[0] for path in active_paths}
            for subfolder in SharedPath(self.spark, f"{self.root}/{name}").children():
                path = f"{self.root}/{name}/{subfolder}"
                candidates = [path]
                if path in active_parents:
                    candidates = [
                        f"{path}/{_PARTITION_COLUMN}={part}"
                        for part in self._parts_in(path)
                    ]
                unused += [
                    candidate
                    for candidate in candidates
                    if candidate not in active_paths
                ]
        return sorted(unused)

    def _write(self, name: str, content: TableContent, subfolder: str) -> dict:
        if isinstance(content, list):
            writes = [
                partial(self._write, name, item, f"{subfolder}-{i}")
                for i, item in enumerate(content)
            ]
            entries = run_concurrently(self.spark, *writes)
            return entries[0] | {
                "parts": {
                    part: path
                    for entry in entries
                    for part, path in entry["parts"].items()
                }
            }
        content = content() if callable(content) else content
        relative_path = f"{name}/{subfolder}"
        path = f"{self.root}/{relative_path}"
        if isinstance(content, DataFrame):
            parquet_writer(content).save(path)
            return {"schema": content.schema.jsonValue(), "parts": {"": relative_path}}
        sorted_df = content.rows.withColumn(
            _PARTITION_COLUMN, content.part
        ).sortWithinPartitions(_PARTITION_COLUMN, *content.order)
        parquet_writer(sorted_df).option(
            "maxRecordsPerFile", _MAX_FILE_ROWS
        ).partitionBy(_PARTITION_COLUMN).save(path)
        retained_parts = {}
        if content.replaces is not None and name in self:
            retained_parts = {
                part: part_path
                for part, part_path in self._tables[name]["parts"].items()
                if part not in content.replaces
            }
        written_parts = {
            part: f"{relative_path}/{_PARTITION_COLUMN}={part}"
            for part in self._parts_in(path)
        }
        if conflicts := sorted(written_parts.keys() & retained_parts.keys()):
            raise WriteConflictError(
                f"Rows for {name} fall in parts that were not to be replaced: {', '.join(conflicts)}"
            )
        return {
            "schema": content.rows.schema.jsonValue(),
            "parts": retained_parts | written_parts,
        }

    def _parts_in(self, path: str) -> list[str]:
        children = SharedPath(self.spark, path).children()
        return [
            child.removeprefix(f"{_PARTITION_COLUMN}=")
            for child in children
            if child.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _index_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_index/{version:08d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so even a long history needs few probes."""
        version, stride = 0, 1
        while stride:
            if self._index_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version
