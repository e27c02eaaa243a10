"""Incremental table snapshots, taken by key range while the CDC stream keeps running.

Each range's rows are published as snapshot reads at the log position where the read began. Any
change the read missed or saw early is at or after that position, and a read sorts before every
other op at the same position. Streamed changes therefore take precedence on overlap, and the
snapshot and the stream never have to wait for each other.
"""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.positions import log_order
from rowtide.operators.capture import (
    filter_table_changes,
    range_snapshot_changes,
    route_topics,
)
from rowtide.operators.decode import decode_published
from rowtide.operators.encode import encode_changes
from rowtide.operators.ordered import first_per_group, last_per_group, sort_key
from rowtide.operators.skew import lookup_join
from rowtide.schemas import (
    ACTIVITY,
    LOG_POSITION,
    RANGE_READS,
    TOPIC_PREFIX,
    feed_schema,
    range_rows_schema,
)
from rowtide.scratch import release_materialized, materialize
from rowtide.sources.results import ResultFolder
from rowtide.sources.stored import BatchId
from rowtide.sources.tables import (
    Location,
    read_table,
    stream_table,
    ensure_parallelism,
)
from rowtide.sources.topics import Topics, read_published, write_topics
from rowtide.spec import TableSpec
from rowtide.streaming.batches import start_batches

_RANGE_COLUMNS = ["id_from", "id_to"]


def snapshot_in_chunks(
    spark: SparkSession,
    feed: str,
    checkpoint: str,
    reads: Location,
    fetched: Location,
    topics: Topics,
    ranges_per_step: int = 100_000,
    max_ranges: int | None = None,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
    available_now: bool = False,
) -> StreamingQuery:
    """Stream the changes in ``feed`` to ``topics`` while publishing a snapshot by key range.

    ``reads`` lists the read attempts for each id range, and ``fetched`` holds their rows. The last
    completed attempt per range is published and then checkpointed, ``ranges_per_step`` ranges at a
    time. A restart resumes with the ranges not yet checkpointed, such as one whose read was
    interrupted and has since been retried. Ranges beyond ``max_ranges`` wait for the next run.
    Returns the still-running query once the ranges are published. Delivery is at least once.
    """
    write_lock = Lock()

    def publish(changes: DataFrame) -> None:
        messages = encode_changes(
            route_topics(changes, prefix), table, first_seq=F.col("feed_no")
        )
        # Concurrent appends to the same directory would share temporary files.
        with write_lock:
            write_topics(messages, topics)

    def publish_batch(changes: DataFrame, _: BatchId) -> None:
        publish(
            first_per_group(changes, [*table.key, "op", *LOG_POSITION], ["feed_no"])
        )

    change_stream = filter_table_changes(
        stream_table(spark, feed, feed_schema(table)), table
    )
    query = start_batches(change_stream, publish_batch, checkpoint, available_now)
    try:
        tracker = _SnapshotRangeTracker(
            spark, reads, fetched, f"{checkpoint}/published-ranges", table
        )
        remaining = float("inf") if max_ranges is None else max_ranges
        while remaining and (
            published := tracker.publish_next(min(remaining, ranges_per_step), publish)
        ):
            remaining -= published
    except BaseException:
        query.stop()
        raise
    return query


class _SnapshotRangeTracker:
    """Tracks a snapshot's completed range reads and checkpoints those already published."""

    def __init__(
        self,
        spark: SparkSession,
        reads: Location,
        fetched: Location,
        state_path: str,
        table: TableSpec,
    ) -> None:
        finished = read_table(spark, reads, RANGE_READS).filter(
            F.col("finished_at").isNotNull()
        )
        positions = finished.select(*_RANGE_COLUMNS, "read_no", "log_file", "log_pos")
        self._chosen = last_per_group(positions, _RANGE_COLUMNS, ["read_no"])
        self._rows = read_table(spark, fetched, range_rows_schema(table))
        self._record = ResultFolder(spark, state_path, self._chosen.schema)
        self._table = table

    def publish_next(self, limit: int, publish: Callable[[DataFrame], None]) -> int:
        """Publish up to ``limit`` pending ranges, lowest first, and return the number published."""
        pending = self._chosen.join(self._record.read(), "read_no", "left_anti")
        ranges = materialize(pending.orderBy(*_RANGE_COLUMNS).limit(limit), "ranges")
        n_ranges, min_id, max_id = ranges.agg(
            F.count("*"), F.min("id_from"), F.max("id_to")
        ).first()
        if n_ranges:
            (key,) = self._table.key
            candidates = ensure_parallelism(
                self._rows.filter(F.col(key).between(min_id, max_id)), key
            )
            rows = lookup_join(candidates, ranges, ["read_no"], "inner").dropDuplicates(
                [key]
            )
            changes = range_snapshot_changes(rows, self._table)
            publish(changes.withColumn("feed_no", F.lit(None).cast("long")))
            self._record.append(ranges)
        release_materialized(ranges)
        return n_ranges


def replay_snapshot(
    spark: SparkSession,
    topics: str,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Return the latest change per key from :func:`snapshot_in_chunks` output, including deletes.

    ``n_streamed`` counts the key's distinct streamed changes. Redelivered changes are
    deduplicated, keeping the first arrival.
    """
    messages = read_published(spark, topics).filter(
        F.col("topic") == table.topic(prefix)
    )
    changes = decode_published(messages, table).withColumn(
        "streamed", F.col("seq").isNotNull()
    )
    deduped = first_per_group(
        changes, [*table.key, *LOG_POSITION, "op", "streamed"], ["seq"]
    )
    payload = F.struct(*table.fields, "op", *LOG_POSITION)
    latest = deduped.groupBy(*table.key).agg(
        F.max_by(payload, sort_key([*log_order(), "streamed"])).alias("last"),
        F.count_if("streamed").alias("n_streamed"),
    )
    return latest.select(*table.key, "last.*", "n_streamed")
