"""Jobs that rewrite topic archives or decode schema metadata supplied by producers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.clock import wall_clock
from rowtide.operators import anonymise, logical_types, notices, repartition
from rowtide.operators.decode import (
    filter_change_messages,
    decode_messages,
    split_decoded,
)
from rowtide.schemas import (
    ACTIVITY,
    LOG_POSITION,
    TOPIC_PARTITION_OFFSET,
    MESSAGES,
    TOPIC_PREFIX,
    replica_schema,
)
from rowtide.scratch import cached, release_materialized, materialize
from rowtide.sources.results import replace_result
from rowtide.sources.tables import Location, read_table, ensure_parallelism
from rowtide.sources.topics import Topics, read_topics
from rowtide.spec import TableSpec

_REJECTED_COLUMNS = (*TOPIC_PARTITION_OFFSET, "reason", "msg_key", "msg_value")


def repartition_topics(
    spark: SparkSession,
    archive: Location,
    target: str,
    offset_map: str,
    quarantine: str,
    partitions: int,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Write an archive of deduplicated changes with ``partitions`` partitions per topic.

    All changes for a key go to one partition in log order, so parallel consumers can apply them as
    they arrive. ``offset_map`` maps each original message to its change's new partition and offset.
    """
    if partitions < 1:
        raise ValueError("A topic needs at least one partition")
    messages = filter_change_messages(read_table(spark, archive, MESSAGES), prefix)
    with cached(
        decode_messages(ensure_parallelism(messages, "msg_offset"), table)
    ) as decoded:
        changes, rejected = split_decoded(decoded)
        replace_result(rejected, quarantine)
        deliveries = changes.select(
            *TOPIC_PARTITION_OFFSET, *table.key, "op", *LOG_POSITION
        ).distinct()
        deliveries = materialize(deliveries, "deliveries")
    new_offsets = materialize(
        repartition.assign_partition_offsets(deliveries, table, partitions),
        "new-places",
    )
    replace_result(repartition.map_offsets(deliveries, new_offsets, table), offset_map)
    repartitioned = repartition.repartition_messages(messages, new_offsets, table)
    result = replace_result(repartitioned, target, ["topic"], regroup=False)
    release_materialized(deliveries, new_offsets)
    return result


def anonymise_inactive_users(
    spark: SparkSession,
    log: Location,
    replica: Location,
    archive: Location,
    target: str,
    active_since: datetime,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Copy the log, replica and archive with the IDs of inactive and erased users removed.

    A user's ID is retained if the log has an event for them at or after ``active_since``. Copies
    are written to ``log``, ``replica`` and ``archive`` under ``target``. Invalid messages cannot be
    anonymised, so they are dropped and only their topic, partition, offset and rejection reason are
    recorded in ``invalid``. Returns the written messages.
    """
    events = read_table(spark, log, ACTIVITY.schema)
    recent_events = events.filter(F.col("event_time") >= wall_clock(active_since))
    active_users = materialize(
        recent_events.select("user_id").distinct(), "active-users"
    )
    replace_result(anonymise.anonymise_rows(events, active_users), f"{target}/log")
    replica_df = read_table(spark, replica, replica_schema(ACTIVITY))
    replace_result(
        anonymise.anonymise_rows(replica_df, active_users), f"{target}/replica"
    )

    messages = filter_change_messages(read_table(spark, archive, MESSAGES), prefix)
    deduplicated = ensure_parallelism(messages, *TOPIC_PARTITION_OFFSET).dropDuplicates(
        list(TOPIC_PARTITION_OFFSET)
    )
    decoded = decode_messages(deduplicated, ACTIVITY, keep_text=True)
    validated = decoded.select(
        *MESSAGES.fieldNames(), F.col("rejected_as").alias("reason")
    )
    with cached(anonymise.with_image_users(validated)) as validated:
        is_valid = F.col("reason").isNull()
        invalid_offsets = validated.filter(~is_valid).select(
            *TOPIC_PARTITION_OFFSET, "reason"
        )
        replace_result(invalid_offsets, f"{target}/invalid")
        anonymised = anonymise.anonymise_messages(
            validated.filter(is_valid).drop("reason"), active_users
        )
        result = replace_result(
            anonymised, f"{target}/archive", ["topic"], regroup=False
        )
    release_materialized(active_users)
    return result


def derive_schema_history(
    spark: SparkSession,
    topics: Topics,
    target: str,
    quarantine: str,
    topic: str = TOPIC_PREFIX,
) -> DataFrame:
    """Write the schema history derived from the schema change events on ``topic``.

    The output has the format that ``replicate-all-versions`` expects. All other messages on the
    topic go to ``quarantine``.
    """
    messages = read_topics(spark, topics).filter(F.col("topic") == topic)
    with cached(notices.decode_schema_changes(messages)) as decoded:
        is_valid = F.col("reason").isNull()
        replace_result(
            decoded.filter(~is_valid).select(*_REJECTED_COLUMNS).distinct(), quarantine
        )
        return replace_result(
            notices.assign_schema_versions(decoded.filter(is_valid)), target
        )


def decode_logical_types(
    spark: SparkSession, topics: Topics, target: str, quarantine: str, columns: str
) -> DataFrame:
    """Decode each message using its embedded schema and write the typed rows.

    ``columns`` lists the fields to read as DDL, e.g. ``id bigint, due date, price decimal(12,2)``.
    The output holds the decoded ``row``, the raw values in ``sent`` and their logical ``types``.
    Messages with incompatible values go to ``quarantine``.
    """
    messages = read_topics(spark, topics)
    with cached(
        logical_types.decode_logical_types(messages, StructType.fromDDL(columns))
    ) as decoded:
        is_valid = F.col("reason").isNull()
        replace_result(
            decoded.filter(~is_valid).select(*_REJECTED_COLUMNS).distinct(), quarantine
        )
        valid_df = decoded.filter(is_valid).select(
            *TOPIC_PARTITION_OFFSET, "row", "sent", "types"
        )
        return replace_result(valid_df, target)
