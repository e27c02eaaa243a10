"""Encode change events as keyed JSON messages.

The key holds the row's primary key. The value is an envelope::

    {"before": ROW or null, "after": ROW or null,
     "source": {"db", "table", "file", "pos", "row", "ts_ms"}, "op", "ts_ms"}

In the wrapped format, key and value are each ``{"schema": ..., "payload": <the above>}``. A delete
is followed by a tombstone, a message with the same key and a null value, which lets log compaction
remove the row from the topic.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from rowtide.functions.clock import epoch_millis
from rowtide.functions.positions import DELETE, log_order
from rowtide.functions.wire import describe_type, to_wire
from rowtide.operators.ordered import running_sum, scan_groups
from rowtide.schemas import LOG_POSITION
from rowtide.spec import TableSpec

SOURCE_TYPE = (
    StructType()
    .add("db", StringType(), False)
    .add("table", StringType(), False)
    .add("file", StringType(), False)
    .add("pos", LongType(), False)
    .add("row", IntegerType(), False)
    .add("ts_ms", LongType(), False)
)


def encode_changes(
    changes: DataFrame,
    table: TableSpec,
    wrapped: bool = True,
    first_seq: Column | int = 1,
) -> DataFrame:
    """Encode one message per routed change, plus a tombstone per delete, without a shuffle.

    Besides ``topic``, ``msg_key`` and ``msg_value``, each message has columns for its change's op
    and log position, since a tombstone has no value to carry them. ``seq`` is ``first_seq``, plus
    one for a tombstone. For per-key sequence numbers, use :func:`encode_in_log_order`.
    """
    sequenced = changes.withColumn("seq", n_messages() - 1 + first_seq)
    return _build_messages(add_tombstones(sequenced), table, wrapped)


def encode_in_log_order(
    changes: DataFrame, table: TableSpec, wrapped: bool = True, whole_keys: bool = False
) -> DataFrame:
    """Deduplicate a range of the change log and encode it as :func:`encode_changes` does.

    ``seq`` numbers each key's messages from 1 in log order, and each task emits them in that order.
    A hot key is spread over several tasks unless ``whole_keys`` is set. The JSON is built last, so
    only the much smaller change rows are shuffled and sorted.
    """
    aggregates = {"seq": running_sum(n_messages())}
    keys = [*table.key, "topic"]
    sequenced = scan_groups(changes, keys, log_order(), aggregates, distinct=True)
    if whole_keys:
        sequenced = sequenced.repartition(*keys)
    ordered = add_tombstones(sequenced).sortWithinPartitions("topic", *table.key, "seq")
    return _build_messages(ordered, table, wrapped)


def n_messages() -> Column:
    """Return the message count per change: two for a delete and its tombstone, otherwise one."""
    return F.when(F.col("op") == DELETE, 2).otherwise(1).cast("long")


def add_tombstones(changes: DataFrame) -> DataFrame:
    """Add a tombstone row per delete. The input ``seq`` must be that of a change's last message."""
    is_delete = F.col("op") == DELETE
    flags = F.when(is_delete, F.lit([False, True])).otherwise(F.lit([False]))
    seq = F.col("seq") - (is_delete & ~F.col("tombstone")).cast("int")
    return changes.withColumn("tombstone", F.explode(flags)).withColumn("seq", seq)


def encode_key(table: TableSpec) -> Column:
    """Encode a row's primary key as JSON, without the schema wrapper."""
    return _to_json(
        F.struct(*(_encode_field(table, name, F.col(name)) for name in table.key))
    )


def _encode_field(table: TableSpec, name: str, value: Column) -> Column:
    return to_wire(value, table.schema[name].dataType).alias(table.source_name(name))


def _build_messages(changes: DataFrame, table: TableSpec, wrapped: bool) -> DataFrame:
    def encode_image(image: Column) -> Column:
        values = {
            name: F.col(name) if name in table.key else image[name]
            for name in table.columns
        }
        fields = (_encode_field(table, name, value) for name, value in values.items())
        return F.when(image.isNotNull(), F.struct(*fields))

    source = F.struct(
        F.col("db_name").alias("db"),
        F.col("table_name").alias("table"),
        F.col("log_file").alias("file"),
        F.col("log_pos").alias("pos"),
        F.col("log_row").alias("row"),
        epoch_millis(F.col("changed_at")).alias("ts_ms"),
    )
    envelope = F.struct(
        encode_image(F.col("before_row")).alias("before"),
        encode_image(F.col("after_row")).alias("after"),
        source.alias("source"),
        "op",
        F.unix_millis(F.current_timestamp()).alias("ts_ms"),
    )
    key, value = encode_key(table), _to_json(envelope)
    if wrapped:
        key, value = _wrap_with_schema(key, _key_type(table)), _wrap_with_schema(
            value, _envelope_type(table)
        )
    return changes.select(
        "topic",
        key.alias("msg_key"),
        F.when(~F.col("tombstone"), value).alias("msg_value"),
        "op",
        *LOG_POSITION,
        "seq",
    )


def _to_json(payload: Column) -> Column:
    return F.to_json(payload, {"ignoreNullFields": "false"})


def _wrap_with_schema(payload: Column, payload_type: StructType) -> Column:
    schema = json.dumps(describe_type(payload_type), separators=(",", ":"))
    return F.concat(F.lit(f'{{"schema":{schema},"payload":'), payload, F.lit("}"))


def _source_field(table: TableSpec, name: str) -> StructField:
    # Captured images may contain nulls regardless of the table's constraints, and those nulls are
    # published, so every non-key field is nullable.
    return StructField(
        table.source_name(name), table.schema[name].dataType, name not in table.key
    )


def _key_type(table: TableSpec) -> StructType:
    return StructType([_source_field(table, name) for name in table.key])


def _envelope_type(table: TableSpec) -> StructType:
    row_schema = StructType([_source_field(table, name) for name in table.columns])
    return (
        StructType()
        .add("before", row_schema)
        .add("after", row_schema)
        .add("source", SOURCE_TYPE, False)
        .add("op", StringType(), False)
        .add("ts_ms", LongType(), False)
    )
