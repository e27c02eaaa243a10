"""Streaming change data capture (CDC) jobs that publish changes to topics."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.files import SharedPath
from rowtide.functions.positions import LogPosition
from rowtide.operators.capture import (
    capture_inserts,
    filter_changes_after,
    filter_captured,
    get_latest_position,
    route_topics,
)
from rowtide.operators.encode import encode_changes
from rowtide.schemas import ACTIVITY, CONNECTOR, TOPIC_PREFIX, change_schema
from rowtide.sources.offsets import save_position, saved_position
from rowtide.sources.stored import BatchId
from rowtide.sources.tables import stream_table
from rowtide.sources.topics import Topics, write_in_log_order, write_topics
from rowtide.spec import TableSpec
from rowtide.streaming.batches import start_batches


def resume_capture(
    spark: SparkSession,
    log: str,
    checkpoint: str,
    topics: Topics,
    offsets: str,
    connector: str = CONNECTOR,
    databases: str | None = None,
    tables: str | None = None,
    prefix: str = TOPIC_PREFIX,
    table: TableSpec = ACTIVITY,
    available_now: bool = False,
) -> StreamingQuery:
    """Stream the change log to topics, resuming from the connector's position in ``offsets``.

    The highest published position is committed to ``offsets`` after each batch. Delivery is
    at-least-once: a batch that fails partway through is republished.
    """
    start_position = _starting_position(spark, checkpoint, offsets, connector)
    changes = filter_changes_after(
        stream_table(spark, log, change_schema(table)), start_position
    )

    def publish_batch(batch_df: DataFrame, _: BatchId) -> None:
        write_in_log_order(batch_df, table, topics)
        newer_changes = filter_changes_after(
            batch_df, saved_position(spark, offsets, connector)
        )
        if latest_position := get_latest_position(newer_changes):
            save_position(spark, offsets, connector, latest_position)

    captured = route_topics(filter_captured(changes, databases, tables), prefix)
    return start_batches(captured, publish_batch, checkpoint, available_now)


def _starting_position(
    spark: SparkSession, checkpoint: str, offsets: str, connector: str
) -> LogPosition | None:
    """Return the committed position as of this checkpoint's first run, persisting it on that run.

    Restarting from the latest committed position would drop changes that arrive out of order.
    """
    position_file = SharedPath(spark, checkpoint) / "starting-position.json"
    if not position_file.exists():
        position_file.create_text(json.dumps(saved_position(spark, offsets, connector)))
    position = json.loads(position_file.read_text())
    return LogPosition(*position) if position else None


def capture_inserts_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    topics: Topics,
    after_id: int | None = None,
    prefix: str = TOPIC_PREFIX,
    table: TableSpec = ACTIVITY,
    available_now: bool = False,
) -> StreamingQuery:
    """Continuously publish rows appended to a Parquet directory as insert events.

    To continue from a snapshot, pass its maximum id as ``after_id``.
    """
    inserts = capture_inserts(
        stream_table(spark, source, table.schema), table, after_id
    )
    messages = encode_changes(route_topics(inserts, prefix), table)
    return start_batches(
        messages,
        lambda batch_df, _: write_topics(batch_df, topics),
        checkpoint,
        available_now,
    )
