"""Topic audits: delivery, ordering, lag and schema drift.

A message archived twice is counted once; a change redelivered at another offset is counted again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from rowtide.functions.barrier import pushdown_barrier
from rowtide.functions.clock import floor_hour, interval_to_millis
from rowtide.functions.positions import DELETE, READ, position
from rowtide.functions.strict_json import json_kind, tag_strings, untag
from rowtide.operators.decode import decode_messages, with_payload, with_row_key
from rowtide.operators.ordered import preceding_max, scan_groups
from rowtide.operators.skew import salted_join
from rowtide.schemas import LOG_POSITION, TOPIC_PARTITION_OFFSET
from rowtide.scratch import materialize
from rowtide.spec import TableSpec

_PARTITION_KEY = ("topic", "partition_no")


def audit_delivery(
    logged: DataFrame, delivered: DataFrame, table: TableSpec
) -> DataFrame:
    """Find a table's logged changes that were not delivered to its topic exactly once.

    ``delivered`` holds the topic's decoded changes. Only the log range between the lowest and
    highest delivered positions is audited. Snapshot reads are excluded.
    """
    change_key = [*table.key, "op", "_position"]
    deliveries = materialize(
        delivered.withColumn("_position", position())
        .groupBy(*change_key)
        .agg(
            F.count_distinct(F.struct("partition_no", "msg_offset")).alias(
                "n_deliveries"
            ),
            F.min("appended_at").alias("first_delivered_at"),
        ),
        "deliveries",
    )
    bounds = F.struct(F.min("_position").alias("low"), F.max("_position").alias("high"))
    audit_range = deliveries.agg(bounds).scalar()
    expected = (
        logged.select(*table.key, "op", *LOG_POSITION)
        .filter(
            (F.col("op") != READ)
            & position().between(audit_range["low"], audit_range["high"])
        )
        .distinct()
        .withColumn("_position", position())
    )
    delivery_counts = expected.join(deliveries, change_key, "left").fillna(
        0, ["n_deliveries"]
    )
    return delivery_counts.filter(F.col("n_deliveries") != 1).drop("_position")


def topic_health(messages: DataFrame, table: TableSpec, prefix: str) -> DataFrame:
    """Count missing offsets, redeliveries and out-of-order changes per topic partition.

    A change is redelivered if a lower offset has the same key, op and position. Otherwise it is
    out of order if a lower offset has a higher position.
    """
    is_change = F.col("op").isNotNull() & F.col("topic").startswith(f"{prefix}.")
    change_key = F.when(
        is_change, F.struct(position().alias("position"), "op", *table.key)
    )
    # Per partition: one row per distinct change, one for tombstones and one for all other messages.
    message_groups = materialize(
        decode_messages(messages, table)
        .groupBy(change_key.alias("change"), *_PARTITION_KEY, "tombstone")
        .agg(
            F.count_distinct("msg_offset").alias("n"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        ),
        "topic-contents",
    )
    max_position_scan = {"reached": preceding_max("change.position")}
    scanned = scan_groups(
        message_groups, _PARTITION_KEY, ["first_offset"], max_position_scan
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    n_valid = count_messages_if(F.col("change").isNotNull())
    return scanned.groupBy(*_PARTITION_KEY).agg(
        F.sum("n").alias("n_messages"),
        count_messages_if(F.col("tombstone")).alias("n_tombstones"),
        (F.max("last_offset") - F.min("first_offset") - F.sum("n") + 1).alias(
            "n_missing"
        ),
        n_valid.alias("n_valid"),
        (n_valid - F.count("change")).alias("n_redelivered"),
        F.count_if(F.col("reached") > F.col("change.position")).alias("n_out_of_order"),
    )


def missing_tombstones(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Find deletes with no later tombstone in their partition, which log compaction will retain."""
    is_tombstone = F.col("tombstone")
    deletes_and_tombstones = decode_messages(messages, table).filter(
        is_tombstone | (F.col("op") == DELETE)
    )
    key_cols = (
        F.when(is_tombstone, F.col("row_key")[name]).otherwise(F.col(name)).alias(name)
        for name in table.key
    )
    delete_markers = with_row_key(deletes_and_tombstones, table).select(
        *TOPIC_PARTITION_OFFSET, *key_cols, "appended_at", "tombstone"
    )
    delete_markers = materialize(delete_markers.distinct(), "deletes-and-tombstones")
    join_keys = [*table.key, *_PARTITION_KEY]
    latest_tombstones = (
        delete_markers.filter(is_tombstone)
        .groupBy(*join_keys)
        .agg(F.max("msg_offset").alias("_covered_to"))
    )
    lacks_tombstone = F.col("_covered_to").isNull() | (
        F.col("_covered_to") < F.col("msg_offset")
    )
    deletes = salted_join(
        delete_markers.filter(~is_tombstone), latest_tombstones, join_keys
    ).filter(lacks_tombstone)
    return deletes.select(*TOPIC_PARTITION_OFFSET, *table.key, "appended_at")


def _lag_ms() -> Column:
    return interval_to_millis(F.col("appended_at") - F.col("changed_at"))


def capture_lag_hourly(
    changes: DataFrame, table: TableSpec, slow_threshold_ms: int = 60_000
) -> DataFrame:
    """Compute the lag of decoded changes from database to first delivery, per topic and hour.

    Snapshot reads are excluded, and redeliveries do not increase the lag.
    """
    first_deliveries = (
        changes.filter(F.col("op") != READ)
        .groupBy(*table.key, "topic", "op", *LOG_POSITION, "changed_at")
        .agg(F.min("appended_at").alias("appended_at"))
        .withColumns(
            {"lag_ms": _lag_ms(), "hour_start": floor_hour(F.col("changed_at"))}
        )
    )
    return first_deliveries.groupBy("topic", "hour_start").agg(
        F.count("*").alias("n_changes"),
        F.avg("lag_ms").alias("mean_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") > slow_threshold_ms).alias("n_slow"),
    )


def lag_quantiles(changes: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Estimate p50, p95 and p99 delivery lag per topic and append date, including redeliveries."""
    deliveries = changes.filter(F.col("op") != READ).select(
        *TOPIC_PARTITION_OFFSET,
        F.col("appended_at").cast("date").alias("append_date"),
        _lag_ms().alias("lag_ms"),
    )
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "lag_ms", list(quantiles.values()), int(1 / relative_error)
    )
    quantile_cols = (
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    )
    by_topic_date = deliveries.distinct().groupBy("topic", "append_date")
    return by_topic_date.agg(F.count("*").alias("n_messages"), *quantile_cols)


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Profile the fields and JSON types in each topic's after images, with counts and time ranges.

    Fields are not limited to a declared schema, so the result reveals unannounced schema changes.
    """
    envelope_schema = StructType().add(" after", MapType(StringType(), StringType()))
    tagged = messages.withColumn("_tagged", tag_strings(F.col("msg_value")))
    envelopes = with_payload(
        tagged, "_envelope", F.col("_tagged"), envelope_schema, wrapper=" payload"
    )
    after = F.col("_envelope")[" after"]
    json_types = F.array_join(F.transform(F.map_values(after), json_kind), ",")
    field_names = pushdown_barrier(F.map_keys(after)).alias("names")
    message_schemas = envelopes.select(
        *TOPIC_PARTITION_OFFSET, "appended_at", field_names, json_types.alias("kinds")
    ).distinct()
    # Nearly all messages share a few schemas, so aggregate by schema before exploding into fields.
    schema_counts = message_schemas.groupBy("topic", "names", "kinds").agg(
        F.count("*").alias("n_messages"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )
    exploded = schema_counts.select("*", F.posexplode("names").alias("at", "name"))
    last_index = F.size("names") - F.array_position(F.reverse("names"), F.col("name"))
    fields = exploded.filter(F.col("at") == last_index).withColumns(
        {
            "field_name": untag(F.col("name")),
            "json_kind": F.get(F.split("kinds", ","), "at"),
        }
    )
    return fields.groupBy("topic", "field_name", "json_kind").agg(
        F.sum("n_messages").alias("n_messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
