"""Parquet tables with atomic commits, used for replicas and streaming state.

These tables are updated batch by batch while being read, and must track which batches they have
committed. Each write therefore goes to its own directory, and a small commit file, created last,
lists the directories that make up the new table version::

    replica/_commits/0000000002.json
    replica/_write=1-5f0c2a9e/key_bucket=0/
    replica/_write=1-5f0c2a9e/key_bucket=1/     no longer referenced
    replica/_write=2-b81d77c3/key_bucket=1/

A failed write leaves the table unchanged. A writer deletes its own superseded files once
``spark.rowtide.keepVersions`` newer versions exist, which bounds the disk usage of long-running
streams. Files from earlier runs are retained; see :meth:`StoredTable.retired_folders`. Concurrent
writers are not supported. Regular job results use plain directories instead: see
:mod:`rowtide.sources.results`.
"""

from __future__ import annotations

import json
import logging
from collections import Counter, deque
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.files import SharedPath
from rowtide.sources.partitions import (
    Partition,
    list_partition_folders,
    parse_partition_values,
    row_partition_values,
    read_partitions,
    write_partitions,
)

logger = logging.getLogger(__name__)

# Config key and default for the number of previous table versions to retain.
KEEP_VERSIONS = "spark.rowtide.keepVersions"
DEFAULT_KEEP_VERSIONS = 4


class BatchId(NamedTuple):
    """Identifier for a micro-batch of a streaming query. A replayed batch has the same id."""

    query: str
    number: int


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    # Maps each streaming query to its last batch number and the version that batch committed.
    batches: dict[str, tuple[int, int]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def _parse_partition(folder: str) -> Partition:
    return parse_partition_values(folder.split("/")[1:])


def _parse_write_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("_write=").partition("-")[0])


class StoredTable:
    """A versioned table at ``path``, partitioned by the ``partition_by`` columns.

    An existing table defaults to its committed partition columns. A write with a ``batch`` id is
    skipped if that batch is already committed, which makes streaming replays idempotent. ``notes``
    are small metadata values committed atomically with the rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._commits = self._root / "_commits"
        self._commit = _Commit()
        self._own_commits: deque[_Commit] = deque()
        self._own_folders: set[str] = set()
        committed_partition_by = self._current().partition_by
        self.partition_by = list(partition_by or committed_partition_by)
        if self._commit.version and self.partition_by != committed_partition_by:
            raise ValueError(f"{path} is partitioned by {committed_partition_by}")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._current().version > 0

    def is_begun(self) -> bool:
        """Return whether the table was initialized, even if its first write never finished."""
        return self._commits.exists()

    def has_batch(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same query, has been committed."""
        if batch is None or batch.query not in self._current().batches:
            return False
        last_batch_number, _ = self._commit.batches[batch.query]
        return batch.number <= last_batch_number

    @property
    def notes(self) -> Mapping[str, Any]:
        """The table's custom metadata as of the latest commit."""
        return self._current().notes

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return {_parse_partition(folder) for folder in self._current().folders}

    def partition(self) -> Column:
        """Return an array column of each row's partition values."""
        return row_partition_values(self.partition_by)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partitions that the rows of ``df`` belong to."""
        partitions_df = df.select(self.partition()).distinct()
        return {tuple(values) for (values,) in partitions_df.collect()}

    def is_in(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in any of ``partitions``."""
        partition_array = F.from_json(
            F.lit(json.dumps(list(partitions))), "array<array<string>>"
        )
        return F.array_contains(partition_array, self.partition())

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Return a snapshot of the current rows, optionally limited to ``partitions``.

        The snapshot is unaffected by later writes and stays readable while its version is retained.
        """
        folders = self._folders(partitions)
        return self._read(self._commit, folders)

    def read_last_write(self, query: str | None = None) -> DataFrame:
        """Return the rows written by the latest commit, or the latest from ``query`` if given."""
        commit = self._current()
        if query is not None:
            _, version = commit.batches[query]
            commit = self._load(version)
        return self._read(
            commit, [f for f in commit.folders if _parse_version(f) == commit.version]
        )

    def size(self, partitions: Collection[Partition] | None = None) -> int:
        """Return the total file size in bytes, optionally limited to ``partitions``."""
        return sum((self._root / folder).size() for folder in self._folders(partitions))

    def create(
        self, schema: StructType, notes: Mapping[str, Any] | None = None
    ) -> StoredTable:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(self._base(), schema, [], None, notes)
        return self

    def replace(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._write(df, lambda folder: False, batch, notes)
        return self

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``df`` without rewriting existing rows. An empty DataFrame adds no directory."""
        self._check_columns(df)
        self._write(df, lambda folder: True, batch, notes, may_be_empty=True)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``df``. Any that receive no rows become empty."""
        self._check_columns(df)
        self._write(
            df, lambda folder: _parse_partition(folder) not in partitions, batch
        )

    def compact(self) -> None:
        """Compact partitions that appends have fragmented across multiple directories."""
        folder_counts = Counter(map(_parse_partition, self._current().folders))
        fragmented = {
            partition for partition, count in folder_counts.items() if count > 1
        }
        if fragmented:
            self.replace_partitions(self.read(fragmented), fragmented)

    def retired_folders(self) -> list[str]:
        """List the unreferenced directories left by superseded or failed writes.

        They are safe to delete once no reader is using them.
        """
        commit = self._current()
        write_dirs = [name for name in self._root.names() if name.startswith("_write=")]
        finished_dirs = [
            name for name in write_dirs if _parse_version(name) <= commit.version
        ]
        folders = {
            folder for name in finished_dirs for folder in self._leaf_folders(name)
        }
        return [
            f"{self._root}/{folder}" for folder in sorted(folders - set(commit.folders))
        ]

    def _commit_file(self, version: int) -> SharedPath:
        return self._commits / f"{version:010}.json"

    def _load(self, version: int) -> _Commit:
        return _Commit(**json.loads(self._commit_file(version).read_text()))

    def _current(self) -> _Commit:
        names = (name for name in self._commits.names() if name.endswith(".json"))
        version = max((int(name.removesuffix(".json")) for name in names), default=0)
        if version > self._commit.version:
            self._commit = self._load(version)
        return self._commit

    def _base(self) -> _Commit:
        """Return the base commit for a write. The first commit must not hide existing files."""
        base = self._current()
        if not base.version:
            if any(name[0] not in "_." for name in self._root.names()):
                raise FileExistsError(
                    f"{self._root} holds files that are not a stored table"
                )
            self._commits.make_folder()
        return base

    def _folders(self, partitions: Collection[Partition] | None) -> list[str]:
        folders = self._current().folders
        return [
            f
            for f in folders
            if partitions is None or _parse_partition(f) in partitions
        ]

    def _read(self, commit: _Commit, folders: Sequence[str]) -> DataFrame:
        if not commit.version:
            raise FileNotFoundError(f"No table was committed at {self._root}")
        return read_partitions(
            self._spark, self._root, folders, StructType.fromJson(commit.schema)
        )

    def _check_columns(self, df: DataFrame) -> None:
        if not self.exists():
            return
        schema = StructType.fromJson(self._commit.schema)
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self._root} has columns {expected_dtypes}, not {dict(df.dtypes)}"
            )

    def _write(
        self,
        df: DataFrame,
        keep_folder: Callable[[str], bool],
        batch: BatchId | None = None,
        notes: Mapping[str, Any] | None = None,
        may_be_empty: bool = False,
    ) -> None:
        if self.has_batch(batch):
            return
        base = self._base()
        write_dir = f"_write={base.version + 1}-{uuid4().hex[:8]}"
        write_partitions(df, self._root / write_dir, self.partition_by)
        new_folders = self._leaf_folders(write_dir)
        # For unpartitioned output, Spark writes a file even if the DataFrame is empty.
        if may_be_empty and not self.partition_by:
            if read_partitions(
                self._spark, self._root, new_folders, df.schema
            ).isEmpty():
                new_folders = []
        if not new_folders:
            (self._root / write_dir).remove()
        self._own_folders.update(new_folders)
        self._publish(
            base,
            df.schema,
            [*filter(keep_folder, base.folders), *new_folders],
            batch,
            notes,
        )
        self._expire()

    def _leaf_folders(self, write_dir: str) -> list[str]:
        leaf_dirs = list_partition_folders(self._root / write_dir, self.partition_by)
        return ["/".join((write_dir, *segments)) for segments in leaf_dirs]

    def _publish(
        self,
        base: _Commit,
        schema: StructType,
        folders: list[str],
        batch: BatchId | None,
        notes: Mapping[str, Any] | None,
    ) -> None:
        version = base.version + 1
        batch_entry = {batch.query: (batch.number, version)} if batch else {}
        commit = _Commit(
            version=version,
            schema=schema.toNullable().jsonValue(),
            partition_by=self.partition_by,
            folders=folders,
            batches={**base.batches, **batch_entry},
            notes={**base.notes, **(notes or {})},
        )
        self._commit_file(commit.version).create_text(json.dumps(asdict(commit)))
        self._commit = commit
        self._own_commits.append(commit)
        logger.info("Committed version %d of %s", version, self._root)

    def _expire(self) -> None:
        """Delete commits and directories this instance wrote that no retained version needs."""
        max_versions = 1 + max(
            1, int(self._spark.conf.get(KEEP_VERSIONS, str(DEFAULT_KEEP_VERSIONS)))
        )
        while len(self._own_commits) > max_versions:
            self._commit_file(self._own_commits.popleft().version).remove()
        referenced = {
            folder for commit in self._own_commits for folder in commit.folders
        }
        active_writes = set(map(_parse_write_folder, referenced))
        unreferenced = self._own_folders - referenced
        for name in {
            f if _parse_write_folder(f) in active_writes else _parse_write_folder(f)
            for f in unreferenced
        }:
            (self._root / name).remove()
        self._own_folders -= unreferenced
