"""Jobs that repair inconsistencies found by the audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.audits.topics import audit_delivery
from rowtide.functions.positions import LogPosition, is_after
from rowtide.operators.capture import filter_table_changes, diff_changes, route_topics
from rowtide.operators.decode import decode_changes, filter_table_messages
from rowtide.operators.replay import exclude_deletes
from rowtide.operators.skew import lookup_join
from rowtide.schemas import (
    ACTIVITY,
    LOG_POSITION,
    SOURCE_COPIES,
    TOPIC_PREFIX,
    change_schema,
)
from rowtide.scratch import materialize
from rowtide.sources.replica import Replica
from rowtide.sources.tables import Location, read_table
from rowtide.sources.topics import Topics, read_topics, write_in_log_order
from rowtide.spec import TableSpec


def republish_lost_changes(
    spark: SparkSession,
    log: Location,
    delivered: Topics,
    topics: Topics,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Republish and return the logged changes whose messages were lost or corrupted.

    Consumers order changes by log position, so the late messages fill the gaps without overwriting
    newer changes.
    """
    logged = filter_table_changes(read_table(spark, log, change_schema(table)), table)
    received = decode_changes(
        filter_table_messages(read_topics(spark, delivered), table, prefix), table
    )
    undelivered = audit_delivery(logged, received, table).filter(
        F.col("n_deliveries") == 0
    )
    # The audit result depends on the topic, so materialize it before publishing.
    join_keys = [*table.key, "op", *LOG_POSITION]
    lost = lookup_join(
        logged,
        materialize(undelivered.select(*join_keys), "holes"),
        join_keys,
        "left_semi",
    )
    lost = materialize(lost.select(*logged.columns).distinct(), "lost-changes")
    write_in_log_order(route_topics(lost, prefix), table, topics)
    return lost


def get_snapshot_position(
    spark: SparkSession, snapshots: Location, table: TableSpec = ACTIVITY
) -> LogPosition | None:
    """Return the log position for repairs from a table's latest snapshot, or None if it has none.

    A snapshot excludes changes at its own log offset, so the position precedes the first row there.
    """
    table_snapshots = filter_table_changes(
        read_table(spark, snapshots, SOURCE_COPIES), table
    )
    (latest,) = table_snapshots.agg(
        F.max_by(F.struct("log_file", "log_pos"), "copy_no")
    ).first()
    return latest and LogPosition(*latest, log_row=-1)


def repair_replica(
    spark: SparkSession,
    source: Location,
    target: str,
    at: LogPosition,
    table: TableSpec = ACTIVITY,
) -> DataFrame:
    """Reconcile a replica with its source, writing and returning only the rows that differ.

    ``at`` is the server's log position when the source was read. Repairs are assigned that
    position, so late-arriving older changes cannot overwrite them, and replica rows written by
    newer changes are preserved.
    """
    replica = Replica(spark, target, table)
    replica_df = replica.read()
    source_df = read_table(spark, source, table.schema)
    differences = diff_changes(exclude_deletes(replica_df), source_df, table, at)
    repairs = differences.join(
        replica_df.filter(is_after(at)), list(table.key), "left_anti"
    )
    repairs = materialize(repairs, "repairs")
    replica.apply(repairs)
    return repairs
