"""Versioned storage for job results: plain Parquet tables, published atomically by a commit file.

Overwriting Parquet in place deletes the old rows before the new ones are durable. Instead, every
write goes to a new directory, ``<table>/version=<id>/``, and becomes visible only once
``_commits/<n>.json`` references it. Readers see the state before or after a run, never a partial
one, and a job's progress is committed together with its rows. Nothing is ever deleted. A store
supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.schema import quoted
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import FileSystem, without_wildcards


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table.

    ``partition_by`` names a numeric or month column. ``replacing`` lists the partitions to
    overwrite; ``None`` overwrites the whole table. Set ``arranged`` if the rows are already
    range-partitioned by that column, to avoid another shuffle.
    """

    rows: DataFrame
    partition_by: str | None = None
    replacing: Sequence | None = None
    arranged: bool = False


def append(df: DataFrame, partition_by: str | None = None) -> TableWrite:
    """Return a write that appends the rows to a table."""
    return TableWrite(df, partition_by, replacing=())


class Store:
    """A snapshot of the tables in a directory, taken on open and advanced by its own commits."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = str(root_dir).rstrip("/")
        self._files = FileSystem(spark, self.folder)
        self.commits = self._count_commits()
        self._state = {"tables": {}, "notes": {}}
        if self.commits:
            self._state = json.loads(
                self._files.read_text(self._commit_path(self.commits))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        return sorted(self._state["tables"])

    @property
    def notes(self) -> Mapping:
        """Commit metadata recorded by writers, such as load progress."""
        return self._state["notes"]

    def partitions(self, table: str) -> list[str]:
        """Return the values of the table's non-empty partitions, as strings."""
        return sorted(self._folders(table))

    def paths(self, table: str, partitions: Iterable | None = None) -> list[str]:
        """Return the directories holding the table's current rows, for any Parquet reader."""
        partition_dirs = self._folders(table)
        selected = (
            partition_dirs
            if partitions is None
            else {str(value) for value in partitions}
        )
        rel_paths = [
            path for value in sorted(selected) for path in partition_dirs.get(value, ())
        ]
        return [f"{self.folder}/{path}" for path in rel_paths]

    def size(self, table: str, partitions: Iterable | None = None) -> int:
        """Return the total size in bytes of the table's :meth:`paths`, without opening any file."""
        return sum(map(self._files.size, self.paths(table, partitions)))

    def read(
        self,
        table: str,
        partitions: Iterable | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, or a subset of its partitions.

        If the table does not exist, return an empty DataFrame with the schema of ``like``, or raise
        ``FileNotFoundError`` if ``like`` is not given.
        """
        if table not in self:
            if like is None:
                raise FileNotFoundError(f"{self.folder} holds no table '{table}'")
            return like.limit(0)
        schema = StructType.fromJson(self._state["tables"][table]["schema"])
        paths = [without_wildcards(path) for path in self.paths(table, partitions)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table}"
        )
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def commit(self, writes: Mapping[str, TableWrite | DataFrame], **notes) -> "Store":
        """Write the tables concurrently and commit them atomically with the ``notes`` metadata.

        A plain DataFrame overwrites its table. Other tables and notes are unchanged.
        Raises ``FileExistsError``, and publishes nothing, if another writer has committed first.
        """
        state = {**self.staged(writes)._state, "notes": {**self.notes, **notes}}
        self._files.create_text(self._commit_path(self.commits + 1), json.dumps(state))
        self.commits, self._state = self.commits + 1, state
        return self

    def staged(self, writes: Mapping[str, TableWrite | DataFrame]) -> "Store":
        """Return a copy of the store with the writes staged. Committing the copy publishes them."""
        entries = run_concurrently(
            self.spark,
            *(partial(self._write, table, write) for table, write in writes.items()),
        )
        store = copy(self)
        store._state = {
            **self._state,
            "tables": self._state["tables"] | dict(zip(writes, entries)),
        }
        return store

    def emptied(self) -> "Store":
        """Return a copy with no tables or notes. Committing it unpublishes the existing ones."""
        store = copy(self)
        store._state = {"tables": {}, "notes": {}}
        return store

    def new_version(self, name: str) -> str:
        """Return a unique relative path. Record it in ``notes`` to publish a non-table artifact."""
        return f"{name}/version={self.commits + 1:010d}-{uuid.uuid4().hex[:8]}"

    def _write(self, table: str, write: TableWrite | DataFrame) -> dict:
        if isinstance(write, DataFrame):
            write = TableWrite(write)
        partition_dirs = {} if write.replacing is None else dict(self._folders(table))
        for value in write.replacing or ():
            partition_dirs.pop(str(value), None)
        df = write.rows
        version = self.new_version(table)
        path = f"{self.folder}/{version}"
        if write.partition_by is None:
            df.write.parquet(path)
            new_dirs = {"": version}
        else:
            # Rebalancing coalesces a small partition into one file and splits a large one up.
            partitioned = (
                df if write.arranged else df.hint("rebalance", write.partition_by)
            )
            partitioned.write.parquet(path, partitionBy=write.partition_by)
            names = [name for name in self._files.names(path) if "=" in name]
            new_dirs = {name.partition("=")[2]: f"{version}/{name}" for name in names}
        for value, directory in new_dirs.items():
            partition_dirs[value] = [*partition_dirs.get(value, ()), directory]
        return {"schema": df.schema.jsonValue(), "folders": partition_dirs}

    def _folders(self, table: str) -> Mapping[str, list[str]]:
        return self._state["tables"].get(table, {}).get("folders", {})

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.folder}/_commits/{commit_number:010d}.json"

    def _count_commits(self) -> int:
        """Count commits by exponential search; contiguous numbering avoids a directory listing."""

        def is_missing(commit_number: int) -> bool:
            return not self._files.exists(self._commit_path(commit_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
