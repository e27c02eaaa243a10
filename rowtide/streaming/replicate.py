"""Streaming jobs that consume topics to maintain a replica, row history and a raw message archive."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from rowtide.functions.positions import file_number, log_file_sort_key, log_order
from rowtide.operators.decode import (
    decode_messages,
    split_decoded,
    filter_table_messages,
)
from rowtide.operators.ordered import lead_scan, last_per_group, scan_groups
from rowtide.operators.replay import exclude_deletes
from rowtide.schemas import (
    ACTIVITY,
    TOPIC_PARTITION_OFFSET,
    MESSAGES,
    TOPIC_PREFIX,
    version_schema,
)
from rowtide.scratch import cached
from rowtide.sources.keyed import KeyedTable
from rowtide.sources.replica import Replica
from rowtide.sources.results import ResultFolder
from rowtide.sources.stored import BatchId, StoredTable
from rowtide.sources.topics import Topics, stream_topics
from rowtide.spec import TableSpec
from rowtide.streaming.batches import BatchHandler, start_batches
from rowtide.streaming.ledger import deduplicate_against_table

_ARCHIVE_SCHEMA = StructType([*MESSAGES, StructField("append_date", DateType())])


def _decoded_stream(
    spark: SparkSession, topics: Topics, table: TableSpec, prefix: str
) -> DataFrame:
    return decode_messages(
        filter_table_messages(stream_topics(spark, topics), table, prefix), table
    )


def _with_quarantine(quarantine: StoredTable, handler: BatchHandler) -> BatchHandler:
    """Wrap ``handler`` so it receives only valid changes and invalid messages are quarantined."""

    def process_batch(decoded: DataFrame, batch_id: BatchId) -> None:
        with cached(decoded):
            valid_df, rejected_df = split_decoded(decoded)
            quarantine.append(rejected_df, batch_id)
            handler(valid_df, batch_id)

    return process_batch


def replicate_stream(
    spark: SparkSession,
    topics: Topics,
    checkpoint: str,
    target: str,
    quarantine: str,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain a replica of ``table`` from its change topic.

    The replica retains each key's log position, even after a delete, so stale changes in later
    batches are ignored. Each batch becomes visible to readers atomically.
    """
    handler = _with_quarantine(
        StoredTable(spark, quarantine), Replica(spark, target, table).apply
    )
    decoded = _decoded_stream(spark, topics, table, prefix)
    return start_batches(decoded, handler, checkpoint, available_now)


def maintain_row_history(
    spark: SparkSession,
    topics: Topics,
    checkpoint: str,
    target: str,
    quarantine: str,
    table: TableSpec = ACTIVITY,
    prefix: str = TOPIC_PREFIX,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain an SCD Type 2 history table from a topic; read it with :func:`read_row_history`.

    Late changes are inserted between existing versions in log order. Deletes are stored too, since
    a delete that arrives before its insert must still close that version. Versions are partitioned
    by the log file bucket in which they were closed. A change cannot affect versions closed before
    it, so each batch prunes earlier buckets and avoids rereading a hot key's full history.
    """
    schema = version_schema(table)
    history = KeyedTable(
        spark, target, schema, table.key, table.auto_increment, "closed_in"
    )

    def upsert_batch(changes: DataFrame, batch_id: BatchId) -> None:
        (min_log_bucket,) = changes.agg(F.min(_log_file_bucket())).first()
        history.merge(
            changes.withColumnRenamed("changed_at", "valid_from").drop(
                "topic", "appended_at"
            ),
            partial(_build_row_versions, table=table),
            batch_id,
            sections=lambda closed_in: closed_in is None
            or int(closed_in) >= min_log_bucket,
        )

    handler = _with_quarantine(StoredTable(spark, quarantine), upsert_batch)
    decoded = _decoded_stream(spark, topics, table, prefix)
    return start_batches(decoded, handler, checkpoint, available_now)


def _log_file_bucket() -> Column:
    """Return the log file's bucket number, with 256 consecutive files per bucket."""
    return F.shiftright(file_number(F.col("log_file")), 8)


def _build_row_versions(
    stored: DataFrame, new: DataFrame, table: TableSpec
) -> DataFrame:
    combined = stored.select(*new.columns).unionByName(new)
    deduped = last_per_group(
        combined.withColumn("_file_no", log_file_sort_key(F.col("log_file"))),
        ["log_pos", *table.key, "_file_no", "log_row", "op"],
        ["partition_no", "msg_offset"],
    )
    version_end_scans = {
        "valid_to": lead_scan("valid_from"),
        "closed_by": lead_scan("op"),
        "closed_in": lead_scan(_log_file_bucket()),
    }
    return scan_groups(
        deduped, table.key, log_order(), version_end_scans, like=combined
    )


def read_row_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the row versions written by :func:`maintain_row_history`."""
    versions = exclude_deletes(StoredTable(spark, path).read())
    return versions.drop("partition_no", "msg_offset", "closed_in", "key_bucket")


def archive_topics(
    spark: SparkSession,
    topics: Topics,
    checkpoint: str,
    target: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Archive every raw message exactly once to plain Parquet, partitioned by topic and date.

    Each batch is deduplicated against the archive, so a replay after a crash at any point writes
    only the messages that were not yet committed.
    """
    missing_offset_error = F.raise_error(
        "Only messages that have an offset can be told from their repeats"
    )
    messages = stream_topics(spark, topics).withColumns(
        {
            # Empty partition values are read back as null, so normalize empty topics to match.
            "topic": F.nullif("topic", F.lit("")),
            "msg_offset": F.coalesce("msg_offset", missing_offset_error),
            "append_date": F.col("appended_at").cast("date"),
        }
    )
    archive = ResultFolder(spark, target, _ARCHIVE_SCHEMA, ["topic", "append_date"])

    def archive_batch(batch_df: DataFrame, _: BatchId) -> None:
        archive.append(
            deduplicate_against_table(
                batch_df, archive, TOPIC_PARTITION_OFFSET, "appended_at"
            )
        )

    return start_batches(messages, archive_batch, checkpoint, available_now)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages written by :func:`archive_topics`.

    Partition values cannot be empty strings, so null topics are restored to empty strings.
    """
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(path).fillna("", ["topic"])
