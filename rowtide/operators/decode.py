"""Decode JSON messages, with or without a schema wrapper, into typed change events.

See :mod:`rowtide.operators.encode` for the format. Each message is classified as exactly one of: a
tombstone (null value), a valid change, or a rejected message.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rowtide.functions.barrier import pushdown_barrier
from rowtide.functions.clock import from_epoch_millis
from rowtide.functions.positions import DELETE, OPS
from rowtide.functions.strict_json import has_member, string_value, with_json_object
from rowtide.functions.wire import from_wire, wire_type
from rowtide.operators.encode import SOURCE_TYPE
from rowtide.schemas import LOG_POSITION, TOPIC_PARTITION_OFFSET, MESSAGES
from rowtide.spec import TableSpec

_SOURCE_WIRE_SCHEMA = StructType(
    [
        StructField(n, wire_type(SOURCE_TYPE[n].dataType))
        for n in ("file", "pos", "row", "ts_ms")
    ]
)


def filter_change_messages(messages: DataFrame, prefix: str) -> DataFrame:
    """Return row change messages, excluding the schema change topic named exactly ``prefix``."""
    return messages.filter(F.col("topic").startswith(f"{prefix}."))


def filter_table_messages(
    messages: DataFrame, table: TableSpec, prefix: str
) -> DataFrame:
    """Return the messages on this table's change topic."""
    return messages.filter(F.col("topic") == table.topic(prefix))


def with_payload(
    messages: DataFrame,
    output_column: str,
    text: Column,
    payload_schema: StructType,
    wrapper: str = "payload",
) -> DataFrame:
    """Parse the JSON ``text`` into ``output_column``, unwrapping its ``wrapper`` member if present.

    The result is null if the JSON is malformed or the payload is not an object.
    """
    combined_schema = StructType(
        [*payload_schema.fields, StructField(wrapper, payload_schema)]
    )
    message = F.col("_message")
    unwrapped = F.struct(
        *(message[field].alias(field) for field in payload_schema.fieldNames())
    )
    is_unwrapped = (
        message.isNotNull() & message[wrapper].isNull() & ~has_member(text, wrapper)
    )
    payload = F.when(is_unwrapped, unwrapped).otherwise(message[wrapper])
    parsed = with_json_object(messages, "_message", text, combined_schema)
    return parsed.withColumn(output_column, payload).drop("_message")


def _row_wire_schema(table: TableSpec, columns: Sequence[str]) -> StructType:
    return StructType(
        [
            StructField(table.source_name(n), wire_type(table.schema[n].dataType))
            for n in columns
        ]
    )


def _decode_row_columns(
    row: Column, table: TableSpec, columns: Sequence[str]
) -> list[Column]:
    field_names = [table.source_name(name) for name in columns]
    if len({field_name.lower() for field_name in field_names}) < len(field_names):
        # Spark resolves field names case-insensitively, so rename them by position with a cast.
        field_names = list(columns)
        types = (field.dataType for field in _row_wire_schema(table, columns))
        row = row.cast(StructType(list(map(StructField, field_names, types))))
    return [
        from_wire(row[field_name], table.schema[name].dataType).alias(name)
        for name, field_name in zip(columns, field_names)
    ]


def _any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(F.isnull, columns))


def with_row_key(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Add ``row_key``, a struct of the key columns in ``msg_key``; unparseable fields are null."""
    keyed = with_payload(
        messages, "_key", F.col("msg_key"), _row_wire_schema(table, table.key)
    )
    row_key = F.struct(*_decode_row_columns(F.col("_key"), table, table.key))
    return keyed.withColumn("row_key", row_key).drop("_key")


def _change_columns(envelope: Column, table: TableSpec) -> list[Column]:
    """Extract typed columns from an envelope. Missing or malformed fields become null."""
    op, source = envelope["op"], envelope["source"]
    log_file = string_value(source["file"])
    image = F.when(op == DELETE, envelope["before"]).otherwise(envelope["after"])
    return [
        F.when(op.isin(*OPS), op).alias("op"),
        F.when(F.substring(log_file, -1, 1).between("0", "9"), log_file).alias(
            "log_file"
        ),
        source["pos"].alias("log_pos"),
        source["row"].alias("log_row"),
        from_epoch_millis(source["ts_ms"]).alias("changed_at"),
        *_decode_row_columns(image, table, table.columns),
    ]


def _with_envelope(messages: DataFrame, table: TableSpec) -> DataFrame:
    row_schema = _row_wire_schema(table, table.columns)
    envelope_schema = StructType().add("before", row_schema).add("after", row_schema)
    envelope_schema = envelope_schema.add("source", _SOURCE_WIRE_SCHEMA).add(
        "op", StringType()
    )
    return with_payload(messages, "_envelope", F.col("msg_value"), envelope_schema)


def decode_published(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Decode messages encoded by this library into changes, preserving ``seq``.

    The messages are trusted and not validated, so an image or any of its fields may be null. The
    key comes from ``msg_key`` and the other fields from ``after``; those are null for deletes.
    """
    keyed = with_row_key(messages.filter(F.col("msg_value").isNotNull()), table)
    parsed = _with_envelope(keyed, table)
    changes = parsed.select(
        "row_key", "seq", *_change_columns(F.col("_envelope"), table)
    )
    fields = (
        F.when(F.col("op") != DELETE, F.col(name)).alias(name) for name in table.fields
    )
    return changes.select("row_key.*", *fields, "op", *LOG_POSITION, "seq")


def decode_messages(
    messages: DataFrame, table: TableSpec, keep_text: bool = False
) -> DataFrame:
    """Parse and validate batch or streaming messages in a single pass, without a shuffle.

    A valid change gets ``op``, its log position, ``changed_at`` and the table's columns from its
    row image: ``before`` for a delete, otherwise ``after``. The image must have every key and NOT
    NULL column with the correct JSON type; a missing or mistyped nullable column becomes null.

    For a rejected message, ``rejected_as`` holds the first applicable reason: ``bad_json``,
    ``bad_op``, ``bad_source`` or ``bad_image``. The raw text of valid changes is dropped unless
    ``keep_text`` is set, which keeps the result small enough to cache.
    """
    envelope = F.col("_envelope")
    parsed = _with_envelope(messages, table).select(
        *MESSAGES.fieldNames(),
        envelope.isNull().alias("_unparsed"),
        *_change_columns(envelope, table),
    )

    required_columns = [
        c.name for c in table.schema if c.name in table.key or not c.nullable
    ]
    rejection_reason = (
        F.when(F.col("_unparsed"), "bad_json")
        .when(F.isnull("op"), "bad_op")
        .when(_any_null([*LOG_POSITION, "changed_at"]), "bad_source")
        .when(_any_null(required_columns), "bad_image")
    )
    validated = parsed.withColumn("_fault", pushdown_barrier(rejection_reason))
    is_valid = F.isnull("_fault")
    is_tombstone = F.isnull("msg_value")
    typed_columns = ("op", *LOG_POSITION, "changed_at", *table.columns)
    columns_to_clear = () if keep_text else ("msg_key", "msg_value")
    return validated.withColumns(
        {
            **{name: F.when(is_valid, validated[name]) for name in typed_columns},
            **{name: F.when(~is_valid, validated[name]) for name in columns_to_clear},
            "tombstone": is_tombstone,
            "rejected_as": F.when(~is_tombstone, F.col("_fault")),
        }
    ).drop("_unparsed", "_fault")


def split_decoded(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`decode_messages` output into valid changes and distinct rejected messages."""
    changes = decoded.filter(F.col("op").isNotNull())
    rejected = decoded.filter(F.col("rejected_as").isNotNull()).select(
        *TOPIC_PARTITION_OFFSET,
        F.col("rejected_as").alias("reason"),
        "msg_key",
        "msg_value",
    )
    return (
        changes.drop("tombstone", "rejected_as", "msg_key", "msg_value"),
        rejected.distinct(),
    )


def decode_changes(messages: DataFrame, table: TableSpec) -> DataFrame:
    """Return the valid changes in ``messages``, one row per message, without deduplicating."""
    changes, _ = split_decoded(decode_messages(messages, table))
    return changes
