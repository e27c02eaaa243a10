"""Replay a stored table through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.files import SharedPath
from rowtide.functions.clock import epoch_seconds
from rowtide.scratch import scratch_folder

# A function that takes (spark, source, checkpoint, ...) and starts a query.
StreamingJob = Callable[..., StreamingQuery]

_MIN_FILE_ROWS = 5000


def play_back(
    df: DataFrame,
    arrival_time_col: str,
    job: StreamingJob,
    batches: int = 3,
    **job_kwargs: object,
) -> None:
    """Replay ``df`` unchanged through ``job`` in roughly equal batches, by ``arrival_time_col``.

    ``job_kwargs`` are passed to the job along with its source and checkpoint. The job is stopped
    and restarted before the last batch.
    """
    if batches < 2:
        raise ValueError("A restart needs a batch before it and one after it")
    spark = df.sparkSession
    work_dir = SharedPath(spark, scratch_folder(spark, "playback"))
    _write_batches(
        df, epoch_seconds(F.col(arrival_time_col)), batches, str(work_dir / "waiting")
    )
    (work_dir / "arrived").make_folder()

    def deliver_batch(batch_number: int) -> None:
        staging_dir = work_dir / f"waiting/part={batch_number}"
        staging_dir.make_folder()
        staging_dir.move_to(work_dir / f"arrived/part={batch_number}")

    for first_batch, *remaining_batches in (range(batches - 1), [batches - 1]):
        deliver_batch(first_batch)
        query = job(
            spark, str(work_dir / "arrived"), str(work_dir / "checkpoint"), **job_kwargs
        )
        try:
            query.processAllAvailable()
            for batch_number in remaining_batches:
                deliver_batch(batch_number)
                query.processAllAvailable()
        finally:
            query.stop()


def _write_batches(
    df: DataFrame, arrival_time: Column, batches: int, path: str
) -> None:
    """Write one partition directory per batch, each with enough files to use all cores."""
    quantiles = [i / batches for i in range(1, batches)]
    row_count, bounds = df.agg(
        F.count("*"), F.percentile_approx(arrival_time, quantiles, 100)
    ).first()
    batch_number = sum(
        (F.when(arrival_time > bound, 1).otherwise(0) for bound in bounds or []),
        F.lit(0),
    )
    num_files = batches * df.sparkSession.sparkContext.defaultParallelism
    writer = df.withColumn("part", batch_number).write.partitionBy("part")
    writer.option(
        "maxRecordsPerFile", max(_MIN_FILE_ROWS, row_count // num_files)
    ).parquet(path)
