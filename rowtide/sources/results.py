"""Job results stored as plain Parquet directories that any tool can read.

New files are written to a hidden staging directory inside the target and moved into place only once
all are complete. A job that fails before then leaves the previous result readable, and a job can
read the result it is overwriting::

    dated/_RESULT                    marks the directory as safe for a job to overwrite
    dated/event_date=2024-03-10/
    dated/_retired/5f0c2a9e/         files replaced by the last run

Files from earlier runs are never deleted, so an accidental rerun can be rolled back. Readers skip
names that start with an underscore. Concurrent writers are not supported.
"""

from collections.abc import Collection, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.files import SharedPath
from rowtide.sources import partitions
from rowtide.sources.partitions import Partition

_MARKER = "_RESULT"
_SUCCESS_MARKER = "_SUCCESS"
_STAGING = "_staging"
_RETIRED = "_retired"


def replace_result(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] = (),
    *,
    regroup: bool = True,
) -> DataFrame:
    """Overwrite ``target`` with ``df`` and return a DataFrame that reads the written files."""
    folder = ResultFolder(df.sparkSession, target, df.schema, partition_by)
    folder.replace(df, regroup)
    return folder.read()


def list_stale_results(spark: SparkSession, target: str) -> list[str]:
    """List the hidden directories left in ``target`` by replaced results and failed writes."""
    hidden_dirs = (SharedPath(spark, target) / name for name in (_RETIRED, _STAGING))
    return [str(folder / name) for folder in hidden_dirs for name in folder.names()]


class ResultFolder:
    """A directory of Parquet files, partitioned by the ``partition_by`` columns.

    Raises ``FileExistsError`` if the directory contains files but has no result marker.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._partition_by = list(partition_by)
        self._root = SharedPath(spark, path)
        if not (self._root / _MARKER).exists():
            if any(not name.startswith(".") for name in self._root.names()):
                raise FileExistsError(
                    f"{path} holds files that are not the result of a job"
                )
            (self._root / _MARKER).create_text("")

    def partition(self) -> Column:
        """Return an array column of each row's partition values."""
        return partitions.row_partition_values(self._partition_by)

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return set(self._folders())

    def read(
        self, selected_partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally limited to ``selected_partitions``."""
        if selected_partitions is None:
            reader = self._spark.read.schema(self._schema)
            return reader.parquet(str(self._root)).select(*self._schema.fieldNames())
        folders = [
            folder
            for partition, folder in self._folders().items()
            if partition in selected_partitions
        ]
        return partitions.read_partitions(
            self._spark, self._root, folders, self._schema
        )

    def replace(self, df: DataFrame, regroup: bool = True) -> None:
        """Overwrite the result with ``df``. ``_SUCCESS`` is absent during the directory swap."""
        staging_dir = self._stage(df, regroup)
        retired_dir = self._root / f"{_RETIRED}/{uuid4().hex[:12]}"
        old_names = [_SUCCESS_MARKER] * (
            self._root / _SUCCESS_MARKER
        ).exists() + _visible_names(self._root)
        _move(old_names, self._root, retired_dir)
        _move(
            [*_visible_names(staging_dir), *{_SUCCESS_MARKER} & {*staging_dir.names()}],
            staging_dir,
            self._root,
        )
        staging_dir.remove()

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Each file appears atomically, but the append as a whole is not atomic."""
        staging_dir = self._stage(df, regroup=True)
        for folder in map(
            "/".join, partitions.list_partition_folders(staging_dir, self._partition_by)
        ):
            _move(
                _visible_names(staging_dir / folder),
                staging_dir / folder,
                self._root / folder,
            )
        staging_dir.remove()

    def _stage(self, df: DataFrame, regroup: bool) -> SharedPath:
        staging_dir = self._root / f"{_STAGING}/{uuid4().hex[:12]}"
        partitions.write_partitions(df, staging_dir, self._partition_by, regroup)
        return staging_dir

    def _folders(self) -> dict[Partition, str]:
        leaf_dirs = partitions.list_partition_folders(self._root, self._partition_by)
        return {
            partitions.parse_partition_values(segments): "/".join(segments)
            for segments in leaf_dirs
        }


def _visible_names(folder: SharedPath) -> list[str]:
    return [name for name in folder.names() if name[0] not in "_."]


def _move(names: Sequence[str], source: SharedPath, target: SharedPath) -> None:
    if names:
        target.make_folder()
    for name in names:
        (source / name).move_to(target / name)
