"""Helpers for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.scratch import scratch_scope
from rowtide.sources.stored import BatchId

BatchHandler = Callable[[DataFrame, BatchId], None]

# State grows unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    available_now: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` per micro-batch, replaying the last one after a failure.

    For aggregations, the handler must consume even a replayed batch, because Spark commits state as
    the batch is evaluated. These batches contain current values, so rewriting them is idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id is stored in the checkpoint. A new checkpoint restarts batch numbering at 0,
        # so the id prevents its batches from being mistaken for replays.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            handler(batch_df, BatchId(query_id, batch_number))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _with_default_settings(spark, _STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()
