"""Repartition topics by assigning new partitions and offsets to their change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowtide.functions.positions import log_file_sort_key, log_order
from rowtide.operators.encode import add_tombstones, encode_key, n_messages
from rowtide.operators.ordered import last_per_group, running_sum, scan_groups
from rowtide.operators.skew import salted_join
from rowtide.schemas import TOPIC_PARTITION_OFFSET, PARTITION_OFFSET
from rowtide.spec import TableSpec


def _with_change_identity(
    deliveries: DataFrame, table: TableSpec
) -> tuple[DataFrame, list[str]]:
    """Return ``deliveries`` with ``file_order`` added, and the columns that identify a change."""
    dedup_keys = ["log_pos", *table.key, "topic", "file_order", "log_row", "op"]
    return (
        deliveries.withColumn("file_order", log_file_sort_key(F.col("log_file"))),
        dedup_keys,
    )


def assign_partition_offsets(
    deliveries: DataFrame, table: TableSpec, num_partitions: int
) -> DataFrame:
    """Assign ``new_partition`` and ``new_offset`` to the latest delivery of each change.

    A single integer key is partitioned by modulo, any other key by hash. Offsets in each partition
    start at 0 and follow log order, with one reserved for a tombstone after each delete.
    """
    first_key, *other_keys = table.key
    is_integer_key = not other_keys and isinstance(
        table.schema[first_key].dataType, IntegralType
    )
    partition_key = F.col(first_key) if is_integer_key else F.xxhash64(*table.key)
    routed = deliveries.withColumn(
        "new_partition", F.pmod(partition_key, F.lit(num_partitions)).cast("int")
    )
    routed, dedup_keys = _with_change_identity(routed, table)
    with_counts = scan_groups(
        last_per_group(routed, dedup_keys, PARTITION_OFFSET),
        ["topic", "new_partition"],
        [*log_order(), *table.key],
        {"sent": running_sum(n_messages())},
        like=routed,
    )
    return with_counts.withColumn("new_offset", F.col("sent") - n_messages()).drop(
        "sent"
    )


def map_offsets(
    deliveries: DataFrame, assignments: DataFrame, table: TableSpec
) -> DataFrame:
    """Map each original message, including redeliveries, to its new partition and offset."""
    deliveries, join_keys = _with_change_identity(deliveries, table)
    joined = salted_join(
        deliveries, assignments.drop("log_file", *PARTITION_OFFSET), join_keys, "inner"
    )
    return joined.select(*TOPIC_PARTITION_OFFSET, "new_partition", "new_offset")


def repartition_messages(
    messages: DataFrame, assignments: DataFrame, table: TableSpec
) -> DataFrame:
    """Return reassigned messages and new tombstones with their key, op, old partition and offset.

    The assignments are computed from a few typed columns, so raw payloads are shuffled only here.
    """
    reassigned = messages.dropDuplicates(list(TOPIC_PARTITION_OFFSET)).join(
        assignments, list(TOPIC_PARTITION_OFFSET)
    )
    return add_tombstones(
        reassigned.withColumn("seq", F.col("new_offset") + n_messages() - 1)
    ).select(
        "topic",
        F.col("new_partition").alias("partition_no"),
        F.col("seq").alias("msg_offset"),
        encode_key(table).alias("msg_key"),
        F.when(~F.col("tombstone"), F.col("msg_value")).alias("msg_value"),
        "appended_at",
        *table.key,
        "op",
        *(F.col(name).alias(f"old_{name}") for name in PARTITION_OFFSET),
    )
