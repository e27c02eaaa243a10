"""Schema definitions for the shop's tables, change log and topic archive."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowtide.spec import TableSpec


def _build_schema(nullable: bool = True, **types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type, nullable) for name, data_type in types.items()]
    )


_ACTIVITY_FIELDS = {
    "user_id": LongType(),
    "product_id": LongType(),
    "product_name": StringType(),
    "product_price": FloatType(),
    "event_type": StringType(),
    "event_time": TimestampNTZType(),
}
_POSITION_FIELDS = {
    "log_file": StringType(),
    "log_pos": LongType(),
    "log_row": IntegerType(),
}

# Event types emitted by the shop. The table also accepts any other string.
VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, ADD_TO_CART, PURCHASE)

# The shop's topic prefix, and the connector name under which its CDC job commits offsets.
TOPIC_PREFIX = "shop"
CONNECTOR = "shop_capture"
# User id shared by all visitors until they sign in.
GUEST_USER = 1

# The activity log. Its id is auto-incremented; name and price are copied from the catalog.
ACTIVITY = TableSpec(
    database="shop",
    name="user_activity_log",
    schema=_build_schema(nullable=False, id=LongType(), **_ACTIVITY_FIELDS),
    key=("id",),
    max_lengths={"product_name": 255, "event_type": 50},
    source_names={"event_time": "timestamp"},
    auto_increment=True,
)

# The current product catalog, one row per product.
CATALOG = _build_schema(
    product_id=LongType(), product_name=StringType(), product_price=DoubleType()
)

# Events waiting to be logged, with event time (from the user's device) and arrival time.
INBOX = _build_schema(
    action_no=LongType(),
    user_id=LongType(),
    product_id=LongType(),
    event_type=StringType(),
    occurred_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

# Messages as stored by the broker. A null value is a tombstone; appended_at is in UTC.
MESSAGES = _build_schema(
    topic=StringType(),
    partition_no=IntegerType(),
    msg_offset=LongType(),
    msg_key=StringType(),
    msg_value=StringType(),
    appended_at=TimestampNTZType(),
)

# Published messages, written to one directory per topic.
PUBLISHED = _build_schema(
    topic=StringType(),
    msg_key=StringType(),
    msg_value=StringType(),
    op=StringType(),
    **_POSITION_FIELDS,
    seq=LongType(),
)

# Table schema versions, each with the log position at which it takes effect.
SCHEMA_HISTORY = _build_schema(
    db_name=StringType(),
    table_name=StringType(),
    log_file=StringType(),
    log_pos=LongType(),
    schema_version=IntegerType(),
    schema_json=StringType(),
)

# Offsets committed by CDC jobs. A connector's highest commit_no is its latest commit.
OFFSETS = _build_schema(
    commit_no=LongType(),
    connector=StringType(),
    **_POSITION_FIELDS,
    saved_at=TimestampNTZType(),
)

# The log position at the time of each full copy of a source table.
SOURCE_COPIES = _build_schema(
    copy_no=LongType(),
    db_name=StringType(),
    table_name=StringType(),
    log_file=StringType(),
    log_pos=LongType(),
    copied_at=TimestampNTZType(),
)

# Snapshot read attempts by id range, each with the log position at the start of the attempt.
# finished_at is null if the attempt was interrupted.
RANGE_READS = _build_schema(
    read_no=LongType(),
    id_from=LongType(),
    id_to=LongType(),
    log_file=StringType(),
    log_pos=LongType(),
    started_at=TimestampNTZType(),
    finished_at=TimestampNTZType(),
)

# Column groups that identify a table, a log position and a message's position in a topic.
TABLE_NAME = ("db_name", "table_name")
LOG_POSITION = tuple(_POSITION_FIELDS)
PARTITION_OFFSET = ("partition_no", "msg_offset")
TOPIC_PARTITION_OFFSET = ("topic", *PARTITION_OFFSET)


def dump_schema(table: TableSpec) -> StructType:
    """Return the text export schema: a line number plus every column as a string."""
    return _build_schema(
        line_no=LongType(), **dict.fromkeys(table.columns, StringType())
    )


def change_schema(table: TableSpec) -> StructType:
    """Return the change log schema: key, source table, before/after images and log position."""
    return _build_schema(
        **{name: table.schema[name].dataType for name in table.key},
        db_name=StringType(),
        table_name=StringType(),
        op=StringType(),
        before_row=table.image_type,
        after_row=table.image_type,
        **_POSITION_FIELDS,
        changed_at=TimestampNTZType(),
    )


def feed_schema(table: TableSpec) -> StructType:
    """Return the CDC feed schema: the change schema plus a sequence number and arrival time."""
    seq_field, arrival_field = _build_schema(
        feed_no=LongType(), arrived_at=TimestampNTZType()
    )
    return StructType([seq_field, *change_schema(table), arrival_field])


def range_rows_schema(table: TableSpec) -> StructType:
    """Return the snapshot row schema: the table's columns plus the read attempt number."""
    return _build_schema(
        **{column.name: column.dataType for column in table.schema}, read_no=LongType()
    )


def replica_schema(table: TableSpec) -> StructType:
    """Return the replica schema: table columns plus the last applied change's op and position."""
    return _build_schema(
        **{column.name: column.dataType for column in table.schema},
        op=StringType(),
        **_POSITION_FIELDS,
    )


def version_schema(table: TableSpec) -> StructType:
    """Return the row history schema: each change with its validity period and topic offset."""
    return _build_schema(
        **{name: table.schema[name].dataType for name in table.key},
        op=StringType(),
        **_POSITION_FIELDS,
        **{column.name: column.dataType for column in table.image_type},
        valid_from=TimestampNTZType(),
        valid_to=TimestampNTZType(),
        closed_by=StringType(),
        closed_in=LongType(),
        partition_no=IntegerType(),
        msg_offset=LongType(),
    )
