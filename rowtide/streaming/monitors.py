"""Streaming metrics for the change log and topics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.clock import HOUR, epoch_seconds, floor_hour, seconds
from rowtide.functions.events import is_event_type
from rowtide.functions.money import balance, balance_delta_columns
from rowtide.functions.positions import DELETE, INSERT, READ, UPDATE
from rowtide.operators.capture import filter_table_changes
from rowtide.operators.decode import filter_change_messages
from rowtide.schemas import (
    ACTIVITY,
    LOG_POSITION,
    PURCHASE,
    TABLE_NAME,
    TOPIC_PREFIX,
    change_schema,
)
from rowtide.sources.keyed import KeyedTable
from rowtide.sources.stored import BatchId, StoredTable
from rowtide.sources.tables import stream_table
from rowtide.sources.topics import Topics, stream_topics
from rowtide.spec import TableSpec
from rowtide.streaming.batches import start_batches
from rowtide.streaming.ledger import DeduplicatingTable
from rowtide.streaming.totals import add_up


def _hourly_volume(changes: DataFrame) -> DataFrame:
    """Count already deduplicated changes by op, per table and hour."""
    aliases = {
        READ: "n_reads",
        INSERT: "n_inserts",
        UPDATE: "n_updates",
        DELETE: "n_deletes",
    }
    grouped = changes.groupBy(
        *TABLE_NAME, floor_hour(F.col("changed_at")).alias("hour_start")
    )
    counts = grouped.agg(
        *(F.count_if(F.col("op") == op).alias(name) for op, name in aliases.items())
    )
    return counts.withColumn("net_rows", F.col("n_inserts") - F.col("n_deletes"))


def track_change_volume(
    spark: SparkSession,
    log: str,
    checkpoint: str,
    target: str,
    table: TableSpec = ACTIVITY,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain hourly counts of each table's distinct reads, inserts, updates and deletes."""
    key_cols = [*table.key, *TABLE_NAME, "op", *LOG_POSITION]
    changes = stream_table(spark, log, change_schema(table)).select(
        *key_cols, "changed_at"
    )
    seen = DeduplicatingTable(changes, f"{target}/_seen", key_cols, "changed_at")
    counts = StoredTable(spark, target).create(_hourly_volume(changes).schema)

    def update_counts(batch_df: DataFrame, batch_id: BatchId) -> None:
        volume = _hourly_volume(seen.first_seen(batch_df, batch_id))
        counts.replace(
            add_up(counts.read(), volume, [*TABLE_NAME, "hour_start"]), batch_id
        )

    return start_batches(changes, update_counts, checkpoint, available_now)


def _purchase_entries(changes: DataFrame) -> DataFrame:
    """Return one row per purchase image, with ``sign`` 1 for after images and -1 for before images."""

    def signed_image(image_col: str, sign: int, *ops: str) -> Column:
        return F.when(
            F.col("op").isin(*ops), F.col(image_col).withField("sign", F.lit(sign))
        )

    images = F.array(
        signed_image("after_row", 1, INSERT, UPDATE),
        signed_image("before_row", -1, UPDATE, DELETE),
    )
    entries = changes.select("id", "op", *LOG_POSITION, "changed_at", F.inline(images))
    purchases = entries.filter(
        is_event_type(PURCHASE) & F.col("product_id").isNotNull()
    )
    return purchases.drop("user_id", "product_name", "event_type", "event_time")


def _product_balances(entries: DataFrame) -> DataFrame:
    amounts = balance_delta_columns(F.col("product_price"), F.col("sign"))
    sums = (F.sum(amount).alias(name) for name, amount in amounts.items())
    return entries.groupBy("product_id").agg(
        F.sum("sign").alias("net_purchases"), *sums
    )


def track_product_totals(
    spark: SparkSession,
    log: str,
    checkpoint: str,
    target: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain purchase counts and revenue per product; read them with :func:`read_product_totals`.

    Updates and deletes retract their before image from the totals, so no replica is needed.
    """
    changes = filter_table_changes(
        stream_table(spark, log, change_schema(ACTIVITY)), ACTIVITY
    )
    entries = _purchase_entries(changes)
    seen = DeduplicatingTable(
        entries, f"{target}/_seen", ["id", "op", *LOG_POSITION, "sign"], "changed_at"
    )
    totals = KeyedTable(
        spark, target, _product_balances(entries).schema, ["product_id"]
    )

    def update_totals(batch_df: DataFrame, batch_id: BatchId) -> None:
        deltas = _product_balances(seen.first_seen(batch_df, batch_id))
        totals.merge(deltas, partial(add_up, group=["product_id"]), batch_id)

    return start_batches(entries, update_totals, checkpoint, available_now)


def read_product_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read the totals written by :func:`track_product_totals`, with revenue in currency units."""
    revenue = balance(F.col("exact_cents"), F.col("excess_cents")).alias("net_revenue")
    return (
        StoredTable(spark, path).read().select("product_id", "net_purchases", revenue)
    )


def watch_capture_stalls(
    spark: SparkSession,
    topics: Topics,
    checkpoint: str,
    target: str,
    max_silence: int = HOUR,
    prefix: str = TOPIC_PREFIX,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain a table of gaps longer than ``max_silence`` seconds between a topic's messages.

    Such a gap cannot fit within a time bucket of ``max_silence`` seconds, so only the first and last
    timestamps per topic and bucket are stored. State grows with time, not with message volume.
    """
    timestamps = filter_change_messages(stream_topics(spark, topics), prefix).select(
        "topic", "appended_at"
    )
    state_table = StoredTable(spark, f"{target}/_seen").create(timestamps.schema)
    stalls = StoredTable(spark, target).create(
        _find_stalls(timestamps, max_silence).schema
    )

    def update_stalls(batch_df: DataFrame, batch_id: BatchId) -> None:
        time_bucket = F.floor(epoch_seconds(F.col("appended_at")) / max_silence)
        grouped = state_table.read().unionByName(batch_df).groupBy("topic", time_bucket)
        bounds = grouped.agg(
            F.array(F.min("appended_at"), F.max("appended_at")).alias("ends")
        )
        state_table.replace(
            bounds.select("topic", F.explode("ends").alias("appended_at")), batch_id
        )
        stalls.replace(_find_stalls(state_table.read(), max_silence), batch_id)

    return start_batches(timestamps, update_stalls, checkpoint, available_now)


def _find_stalls(timestamps: DataFrame, max_silence: int) -> DataFrame:
    previous_time = F.lag("appended_at").over(
        Window.partitionBy("topic").orderBy("appended_at")
    )
    gaps = timestamps.select(
        "topic",
        previous_time.alias("silent_from"),
        F.col("appended_at").alias("silent_until"),
    )
    gap_duration = F.col("silent_until") - F.col("silent_from")
    stalls = gaps.filter(gap_duration > seconds(max_silence))
    return stalls.withColumn("silent_seconds", gap_duration.cast("long"))
