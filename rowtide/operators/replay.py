"""Rebuild table state by replaying change events.

The latest change for each key determines its row (last write wins), so every function here
tolerates out-of-order and duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.positions import DELETE, delivery_order, log_order
from rowtide.operators.ordered import last_per_group, sort_key
from rowtide.schemas import (
    LOG_POSITION,
    TOPIC_PARTITION_OFFSET,
    PARTITION_OFFSET,
    TABLE_NAME,
)
from rowtide.spec import TableSpec


def exclude_deletes(df: DataFrame) -> DataFrame:
    """Filter out rows whose ``op`` is a delete."""
    return df.filter(F.col("op") != DELETE)


def apply_changes(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return the current rows of all tables in a change log. All must share ``table``'s schema."""
    keys = [*table.key, *TABLE_NAME]
    candidates = changes.select(*keys, "op", *LOG_POSITION, "after_row")
    latest = last_per_group(candidates, keys, log_order())
    return exclude_deletes(latest).select(*TABLE_NAME, *table.key, "after_row.*")


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], table: TableSpec
) -> DataFrame:
    """Return the latest decoded change (row, op, log position) per ``keys``, including deletes."""
    columns = list(dict.fromkeys([*keys, *table.columns, "op", *LOG_POSITION]))
    candidates = changes.select(*columns, *PARTITION_OFFSET)
    return last_per_group(candidates, keys, delivery_order()).select(*columns)


def replay_topics(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Rebuild the current rows of each topic from its decoded changes."""
    latest = get_latest_changes(changes, [*table.key, "topic"], table)
    return exclude_deletes(latest).select("topic", *table.columns)


def as_replica_rows(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Convert change log rows or decoded changes to :func:`rowtide.schemas.replica_schema`.

    A delete becomes a delete marker with null fields. Replicas retain it so that a redelivered
    older insert cannot restore the row. Decoded changes also keep their partition and offset.
    """
    if "after_row" in changes.columns:
        changes = changes.select(*table.key, "after_row.*", "op", *LOG_POSITION)
    offset_cols = [name for name in PARTITION_OFFSET if name in changes.columns]
    fields = {name: F.when(F.col("op") != DELETE, F.col(name)) for name in table.fields}
    return changes.withColumns(fields).select(
        *table.columns, "op", *LOG_POSITION, *offset_cols
    )


def merge_replica_rows(
    replica: DataFrame, updates: DataFrame, table: TableSpec
) -> DataFrame:
    """Upsert ``updates`` into ``replica``, keeping the latest row for each key.

    Ties on log position and op go to the higher partition and offset, if present. If the rows
    still tie, the existing replica row is kept.
    """
    existing = replica.withColumn("_stored", F.lit(True))
    candidates = existing.unionByName(updates, allowMissingColumns=True)
    offset_cols = [name for name in PARTITION_OFFSET if name in candidates.columns]
    latest = last_per_group(
        candidates, table.key, [*log_order(), *offset_cols, "_stored"]
    )
    return latest.select(*replica.columns)


def preview_replica_merge(
    replica: DataFrame, updates: DataFrame, table: TableSpec
) -> DataFrame:
    """Return keys :func:`merge_replica_rows` would change, with ``before_row`` and ``after_row``.

    ``updates`` must have one row per key. A row image is null if the key is absent or deleted.
    """

    def select_row_images(df: DataFrame, prefix: str) -> DataFrame:
        image = F.when(F.col("op") != DELETE, F.struct(*table.fields))
        order_key = sort_key(log_order())
        return df.select(
            *table.key,
            image.alias(f"{prefix}_row"),
            order_key.alias(f"_{prefix}_order"),
        )

    incoming = select_row_images(updates, "after")
    joined = incoming.join(
        select_row_images(replica, "before"), list(table.key), "left"
    )
    is_newer = F.col("_before_order").isNull() | (
        F.col("_after_order") > F.col("_before_order")
    )
    return joined.filter(is_newer).select(*table.key, "before_row", "after_row")


def compact_messages(
    messages: DataFrame, changes: DataFrame, table: TableSpec
) -> DataFrame:
    """Return the latest raw message per key, given the ``changes`` decoded from ``messages``.

    Deletes are retained. ``n_superseded`` counts the key's other valid messages. The latest message
    is selected using a few typed columns, so raw payloads are shuffled only once.
    """
    deliveries = changes.select(
        *TOPIC_PARTITION_OFFSET, *table.key, "op", *LOG_POSITION
    ).distinct()
    latest_offsets = (
        deliveries.withColumn("_order", sort_key(delivery_order()))
        .groupBy(*table.key, "topic")
        .agg(
            F.max_by(F.struct("op", *PARTITION_OFFSET), "_order").alias("_last"),
            (F.count("*") - 1).alias("n_superseded"),
        )
        .select("topic", *table.key, "_last.*", "n_superseded")
    )
    compacted = messages.dropDuplicates(list(TOPIC_PARTITION_OFFSET)).join(
        latest_offsets, list(TOPIC_PARTITION_OFFSET)
    )
    return compacted.select(
        "topic", *table.key, "op", *messages.drop("topic").columns, "n_superseded"
    )
