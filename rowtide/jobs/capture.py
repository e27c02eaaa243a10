"""Jobs that publish table snapshots and change events to topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.positions import LogPosition
from rowtide.jobs.ingest import ingest_activity
from rowtide.operators import capture
from rowtide.operators.encode import encode_changes
from rowtide.operators.ingest import get_max_id
from rowtide.schemas import ACTIVITY, CONNECTOR, TOPIC_PREFIX, change_schema
from rowtide.sources.offsets import save_position
from rowtide.sources.stored import StoredTable
from rowtide.sources.tables import (
    Location,
    read_table,
    read_table_if_present,
    ensure_parallelism,
)
from rowtide.sources.topics import Topics, write_in_log_order, write_topics
from rowtide.spec import TableSpec


def _publish(changes: DataFrame, table: TableSpec, topics: Topics, prefix: str) -> None:
    write_topics(encode_changes(capture.route_topics(changes, prefix), table), topics)


def publish_snapshots(
    spark: SparkSession,
    tables: Sequence[tuple[Location, TableSpec]],
    topics: Topics,
    offsets: str,
    connector: str = CONNECTOR,
    prefix: str = TOPIC_PREFIX,
    at: LogPosition = capture.LOG_START,
) -> None:
    """Publish the initial snapshots of several tables, each to its own topic.

    ``at`` is the database log position at the time the tables were read. It is saved to ``offsets``
    only after all rows are published, so an interrupted snapshot restarts from the beginning.
    """
    # Write each topic separately; a multi-topic write would have to sort all JSON by topic first.
    for source, table in tables:
        source_df = ensure_parallelism(
            read_table(spark, source, table.schema), *table.key
        )
        _publish(capture.snapshot_changes(source_df, table, at), table, topics, prefix)
    save_position(spark, offsets, connector, at)


def publish_snapshot(
    spark: SparkSession,
    source: Location,
    topics: Topics,
    offsets: str,
    table: TableSpec = ACTIVITY,
    connector: str = CONNECTOR,
    prefix: str = TOPIC_PREFIX,
    at: LogPosition = capture.LOG_START,
) -> None:
    """Publish every existing row of one table as a snapshot message, then save the log position."""
    publish_snapshots(spark, [(source, table)], topics, offsets, connector, prefix, at)


def publish_changes(
    spark: SparkSession,
    log: Location,
    topics: Topics,
    databases: str | None = None,
    tables: str | None = None,
    prefix: str = TOPIC_PREFIX,
    table: TableSpec = ACTIVITY,
) -> None:
    """Publish the logged changes that match the include lists, preserving log order per key.

    ``databases`` and ``tables`` are comma-separated regular expressions for ``db`` and
    ``db.table``; an unset list matches everything. ``table`` defines the schema of the logged rows.
    """
    changes = read_table(spark, log, change_schema(table))
    routed = capture.route_topics(
        capture.filter_captured(changes, databases, tables), prefix
    )
    write_in_log_order(routed, table, topics)


def poll_inserts(
    spark: SparkSession,
    source: Location,
    target: str,
    after_id: int | None = None,
    table: TableSpec = ACTIVITY,
) -> DataFrame:
    """Poll for new rows without reading the database log and append them to a stored change log.

    The first poll reads IDs above ``after_id``, or all rows if it is unset. The high-water mark is
    saved in the same commit as the changes, so later polls resume from it without duplicates.
    """
    (key,) = table.key
    change_log = StoredTable(spark, target)
    high_water_mark = change_log.notes.get("highest_id", after_id)
    inserts = capture.capture_inserts(
        read_table(spark, source, table.schema), table, high_water_mark
    )
    max_id = get_max_id(inserts, key)
    # Defer rows inserted during this poll to the next one.
    batch_df = inserts.filter(F.col(key) <= F.lit(max_id))
    change_log.append(
        batch_df, notes={"highest_id": high_water_mark if max_id is None else max_id}
    )
    return change_log.read_last_write()


def activity_to_topic(
    spark: SparkSession,
    inbox: Location,
    catalog: Location,
    log: Location,
    quarantine: Location,
    topics: Topics,
    prefix: str = TOPIC_PREFIX,
) -> None:
    """Run the full pipeline: snapshot the log, ingest new activity and publish it as inserts.

    New rows get IDs above all snapshot IDs, and only those rows are published as inserts, so none
    are lost or duplicated between the two phases. The log must have no concurrent writers.
    """
    existing_df = ensure_parallelism(
        read_table_if_present(spark, log, ACTIVITY.schema), "id"
    )
    _publish(capture.snapshot_changes(existing_df, ACTIVITY), ACTIVITY, topics, prefix)
    new_df = ingest_activity(spark, inbox, catalog, log, quarantine)
    _publish(
        capture.capture_inserts(new_df, ACTIVITY, after_id=None),
        ACTIVITY,
        topics,
        prefix,
    )
