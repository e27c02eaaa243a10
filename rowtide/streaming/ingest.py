"""Streaming jobs that write to the activity log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.operators.generate import TrafficConfig, stream_activity
from rowtide.operators.ingest import prepare_actions
from rowtide.schemas import ACTIVITY, CATALOG, INBOX
from rowtide.scratch import cached
from rowtide.sources.stored import BatchId, StoredTable
from rowtide.sources.tables import Location, append_stream, read_table, stream_table
from rowtide.streaming.batches import start_batches


def ingest_activity_stream(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    catalog: Location,
    target: str,
    quarantine: str,
    after_id: int = 0,
    available_now: bool = False,
) -> StreamingQuery:
    """Append incoming actions to a log table with exactly-once semantics.

    Ids start above ``after_id``. The maximum id is committed atomically with each batch's rows, so
    replays add no duplicates and restarts never reuse an id. The catalog is reloaded for each batch.
    """
    schema = StructType([INBOX["action_no"], *ACTIVITY.schema])
    log_table = StoredTable(spark, target).create(schema, {"highest_id": after_id})
    quarantine_table = StoredTable(spark, quarantine)

    def ingest_batch(actions: DataFrame, batch_id: BatchId) -> None:
        if log_table.has_batch(batch_id):
            return
        max_id = log_table.notes["highest_id"]
        valid_df, rejected_df = prepare_actions(
            actions, read_table(spark, catalog, CATALOG), max_id + 1
        )
        quarantine_table.append(rejected_df, batch_id)
        with cached(valid_df):
            log_table.append(
                valid_df, batch_id, {"highest_id": max_id + valid_df.count()}
            )

    return start_batches(
        stream_table(spark, inbox, INBOX), ingest_batch, checkpoint, available_now
    )


def feed_activity(
    spark: SparkSession,
    catalog: Location,
    checkpoint: str,
    target: str,
    rows_per_second: int,
    start: datetime = TrafficConfig.start,
    seed: int = TrafficConfig.seed,
    available_now: bool = False,
) -> StreamingQuery:
    """Stream synthetic activity to a Parquet directory for capture jobs to consume.

    With ``available_now``, each run immediately writes the next second of data and stops. A
    checkpoint cannot be shared between the two modes.
    """
    products = read_table(spark, catalog, CATALOG)
    activity = stream_activity(
        products, rows_per_second, TrafficConfig(start, seed), paced=not available_now
    )
    return append_stream(activity, target, checkpoint, available_now)
