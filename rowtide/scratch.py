"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import SharedPath

_application_folders: dict[str, str] = {}
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame] | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted on JVM exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        shared_dir = SharedPath(spark, shared_folder(spark))
        _application_folders[app_id] = str(shared_dir.make_temporary_folder("rowtide"))
    return f"{_application_folders[app_id]}/{label}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage and gives later steps column pruning and accurate size statistics.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized[materialized_df] = path
    if (scoped_dfs := _scope.get()) is not None:
        scoped_dfs.append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, which must not be read afterwards."""
    for df in dfs:
        SharedPath(df.sparkSession, _materialized.pop(df)).remove()


def replace_materialized(
    previous_df: DataFrame, rows: DataFrame, label: str
) -> DataFrame:
    """Materialize the next iteration's result, then release the one it was computed from."""
    materialized_df = materialize(rows, label)
    release_materialized(previous_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release all DataFrames materialized inside the block when it exits."""
    scoped_dfs: list[DataFrame] = []
    token = _scope.set(scoped_dfs)
    try:
        yield
    finally:
        _scope.reset(token)
        release_materialized(*(df for df in scoped_dfs if df in _materialized))


def materialize_with_cleanup(
    build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and release any intermediates it materialized."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_fn(), label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
