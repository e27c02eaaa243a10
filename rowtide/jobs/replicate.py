"""Jobs that rebuild tables from their topics or from the change log."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.analytics.summaries import event_summary
from rowtide.functions.clock import wall_clock
from rowtide.functions.positions import log_order
from rowtide.operators import evolution, replay
from rowtide.operators.capture import filter_table_changes
from rowtide.operators.decode import (
    filter_change_messages,
    decode_changes,
    decode_messages,
    split_decoded,
    filter_table_messages,
)
from rowtide.operators.ordered import last_per_group
from rowtide.schemas import (
    ACTIVITY,
    MESSAGES,
    SCHEMA_HISTORY,
    TOPIC_PREFIX,
    change_schema,
    replica_schema,
)
from rowtide.scratch import cached, materialize, scratch_scope
from rowtide.sources.replica import Replica
from rowtide.sources.results import replace_result
from rowtide.sources.tables import Location, read_table, ensure_parallelism
from rowtide.sources.topics import Topics, read_topics
from rowtide.spec import TableSpec


def replay_event_summary(
    spark: SparkSession, topics: Topics, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Replay the activity table's topic and report events, users and value per event type."""
    changes = decode_changes(
        filter_table_messages(read_topics(spark, topics), ACTIVITY, prefix), ACTIVITY
    )
    return event_summary(replay.replay_topics(changes, ACTIVITY))


@contextmanager
def _parse_and_quarantine(
    messages: DataFrame, table: TableSpec, quarantine: str
) -> Iterator[DataFrame]:
    """Parse the messages once, quarantine the invalid ones and yield the valid changes."""
    with cached(decode_messages(messages, table)) as decoded:
        changes, rejected_df = split_decoded(decoded)
        replace_result(rejected_df, quarantine)
        yield changes


def decode_topics(
    spark: SparkSession,
    topics: Topics,
    target: str,
    quarantine: str,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Write the topics' valid changes as typed rows, so downstream jobs can skip JSON parsing."""
    messages = filter_change_messages(read_topics(spark, topics), prefix)
    with _parse_and_quarantine(messages, table, quarantine) as changes:
        return replace_result(changes.distinct(), target)


def fill_dead_letters(
    spark: SparkSession,
    topics: Topics,
    target: str,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Write messages that cannot be decoded, with their position, raw text and rejection reason."""
    decoded = decode_messages(
        filter_change_messages(read_topics(spark, topics), prefix), table
    )
    _, rejected_df = split_decoded(decoded)
    return replace_result(rejected_df, target)


def replicate_topics(
    spark: SparkSession,
    topics: Topics,
    target: str,
    quarantine: str,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Rebuild the current state of every captured table, partitioned by topic."""
    messages = filter_change_messages(read_topics(spark, topics), prefix)
    with _parse_and_quarantine(messages, table, quarantine) as changes:
        replayed_df = replay.replay_topics(changes, table)
        return replace_result(replayed_df, target, ["topic"], regroup=False)


def replicate_tables(
    spark: SparkSession,
    topics: Topics,
    tables: Sequence[TableSpec],
    target: str,
    quarantine: str,
    prefix: str = TOPIC_PREFIX,
) -> dict[str, DataFrame]:
    """Rebuild tables with different schemas and keys from their topics in a single run.

    Each message is validated against its own table, and each table is written to a folder under
    ``target`` named after its topic. Other topics are ignored. Returns the tables keyed by topic.
    """
    if not tables:
        raise ValueError("Name at least one table to replicate")
    messages = read_topics(spark, topics)
    tables_by_topic = {}
    rejected_dfs = []
    with scratch_scope():
        for table in tables:
            topic = table.topic(prefix)
            with cached(
                decode_messages(filter_table_messages(messages, table, prefix), table)
            ) as decoded:
                changes, rejected_df = split_decoded(decoded)
                rejected_dfs.append(materialize(rejected_df, "rejected"))
                replayed_df = replay.replay_topics(changes, table).drop("topic")
                tables_by_topic[topic] = replace_result(
                    replayed_df, f"{target}/{topic}"
                )
        replace_result(reduce(lambda acc, df: acc.union(df), rejected_dfs), quarantine)
    return tables_by_topic


def restore_as_of(
    spark: SparkSession,
    topics: Topics,
    target: str,
    moment: datetime,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Write a table's state as of ``moment``, regardless of when its messages arrived."""
    changes = decode_changes(
        filter_table_messages(read_topics(spark, topics), table, prefix), table
    )
    replayed_df = replay.replay_topics(
        changes.filter(F.col("changed_at") <= wall_clock(moment)), table
    )
    return replace_result(replayed_df.drop("topic"), target)


def replicate_all_versions(
    spark: SparkSession,
    topics: Topics,
    history: Location,
    target: str,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Rebuild a table whose schema has evolved, including columns from every schema version."""
    versions = read_table(spark, history, SCHEMA_HISTORY)
    merged_spec = evolution.merge_schema_versions(versions, table)
    changes = decode_changes(
        filter_table_messages(read_topics(spark, topics), table, prefix), merged_spec
    )
    replayed_df = evolution.replay_all_versions(changes, versions, merged_spec)
    return replace_result(replayed_df, target)


def compact_archive(
    spark: SparkSession,
    archive: Location,
    target: str,
    quarantine: str,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
) -> DataFrame:
    """Write a compacted archive with one message per row that replays to the same table state."""
    messages = filter_change_messages(read_table(spark, archive, MESSAGES), prefix)
    with _parse_and_quarantine(
        ensure_parallelism(messages, "msg_offset"), table, quarantine
    ) as changes:
        compacted_df = replay.compact_messages(messages, changes, table)
        return replace_result(compacted_df, target, ["topic"], regroup=False)


def import_replica(
    spark: SparkSession, source: Location, target: str, table: TableSpec = ACTIVITY
) -> DataFrame:
    """Import a consumer's replica into the layout that supports merges and streaming updates."""
    replica = Replica(spark, target, table)
    replica.replace(read_table(spark, source, replica_schema(table)))
    return replica.read()


def merge_into_replica(
    spark: SparkSession, log: Location, target: str, table: TableSpec = ACTIVITY
) -> DataFrame:
    """Merge a batch of change log records into a stored replica.

    The merge is idempotent, and a failed merge leaves the replica unchanged.
    """
    replica = Replica(spark, target, table)
    changes = filter_table_changes(read_table(spark, log, change_schema(table)), table)
    updates = replay.as_replica_rows(changes, table)
    with cached(last_per_group(updates, table.key, log_order())) as latest:
        replica.apply(latest)
    return replica.read()
