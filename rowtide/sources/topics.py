"""Read and write topics of keyed messages, backed by Kafka or one Parquet directory per topic."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.clock import to_utc_ntz
from rowtide.operators.encode import encode_in_log_order
from rowtide.schemas import MESSAGES, PUBLISHED
from rowtide.sources.tables import (
    read_table,
    read_table_if_present,
    stream_table,
    ensure_parallelism,
)
from rowtide.spec import TableSpec

# Broker-assigned metadata columns, absent from Parquet topics published by this library.
_BROKER_COLUMNS = ("partition_no", "msg_offset", "appended_at")


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka`` package.

    ``pattern`` selects the topics to subscribe to. ``options`` are passed through to Spark's Kafka
    source and may contain credentials.

    Each key's changes are produced in log order, except that a hot key's backlog is split across
    tasks. This is safe for consumers that order by log position, as this library's do. For
    consumers that rely on offset order, and for compacted topics, set ``keep_order`` to produce
    each key from a single task.
    """

    bootstrap_servers: str
    pattern: str = ".*"
    keep_order: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def read_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the options for Spark's Kafka source.

        Reads start at the earliest offset because a replica needs the full history.
        ``minPartitions`` splits a hot key's partition across multiple tasks.
        """
        return {
            "subscribePattern": self.pattern,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.write_options(),
        }


# A Parquet file or directory of messages, or a Kafka cluster.
Topics = str | KafkaTopics


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the :data:`rowtide.schemas.MESSAGES` schema."""
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        to_utc_ntz(F.col("timestamp")).alias("appended_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert encoded messages to the schema expected by Spark's Kafka sink."""
    return messages.select("topic", "msg_key", "msg_value").toDF(
        "topic", "key", "value"
    )


def write_topics(messages: DataFrame, target: Topics) -> None:
    """Append encoded messages to their topics. Delivery is at-least-once; consumers deduplicate."""
    if isinstance(target, KafkaTopics):
        to_kafka_records(messages).write.save(format="kafka", **target.write_options())
    else:
        published = messages.select(*PUBLISHED.fieldNames())
        published.write.mode("append").partitionBy("topic").parquet(target)


def write_in_log_order(changes: DataFrame, table: TableSpec, target: Topics) -> None:
    """Encode routed changes in log order and append them to their topics."""
    keep_order = isinstance(target, KafkaTopics) and target.keep_order
    write_topics(encode_in_log_order(changes, table, whole_keys=keep_order), target)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet output of :func:`write_topics`, including op, log position and ``seq``."""
    return read_table_if_present(spark, path, PUBLISHED)


def read_topics(spark: SparkSession, source: Topics) -> DataFrame:
    """Read all messages from Kafka, a Kafka archive, or the Parquet output of :func:`write_topics`.

    In the last case, the partition, offset and append time columns are null.
    """
    if isinstance(source, KafkaTopics):
        return from_kafka_records(
            spark.read.load(format="kafka", **source.read_options(spark))
        )
    messages = read_table(spark, source, MESSAGES, optional=_BROKER_COLUMNS)
    return ensure_parallelism(messages, "msg_offset", "msg_value")


def stream_topics(spark: SparkSession, source: Topics) -> DataFrame:
    """Streaming version of :func:`read_topics`."""
    if isinstance(source, KafkaTopics):
        records = spark.readStream.load(format="kafka", **source.read_options(spark))
        return from_kafka_records(records)
    return stream_table(spark, source, MESSAGES, optional=_BROKER_COLUMNS)
