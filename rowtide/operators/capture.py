"""Capture change events from tables and route them to topics.

Change DataFrames follow :func:`rowtide.schemas.change_schema`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.clock import to_utc_ntz
from rowtide.functions.images import images_differ
from rowtide.functions.positions import (
    DELETE,
    INSERT,
    READ,
    UPDATE,
    LogPosition,
    is_after,
    position,
)
from rowtide.functions.text import matches_include_list
from rowtide.schemas import LOG_POSITION
from rowtide.spec import TableSpec

# Start positions of a new binlog's first two files. By default, snapshots use the first and changes
# captured without the binlog use the second, so that they sort after the snapshot.
LOG_START = LogPosition("binlog.000001", 4)
AFTER_SNAPSHOT = LogPosition("binlog.000002", 4)


def is_captured(databases: str | None = None, tables: str | None = None) -> Column:
    """Check that ``db_name`` and ``db_name.table_name`` match their respective include lists."""
    full_name = F.concat_ws(".", "db_name", "table_name")
    database_matches = matches_include_list(F.col("db_name"), databases)
    return database_matches & matches_include_list(full_name, tables)


def filter_captured(
    changes: DataFrame, databases: str | None = None, tables: str | None = None
) -> DataFrame:
    """Keep the changes that match both include lists. An unset list matches everything."""
    return changes.filter(is_captured(databases, tables))


def route_topics(changes: DataFrame, prefix: str) -> DataFrame:
    """Add a ``topic`` column of the form ``prefix.database.table``, preserving case."""
    return changes.withColumn(
        "topic", F.concat_ws(".", F.lit(prefix), "db_name", "table_name")
    )


def filter_table_changes(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return the changes whose database and table names exactly match ``table``."""
    return changes.filter(
        (F.col("db_name") == table.database) & (F.col("table_name") == table.name)
    )


def filter_changes_after(changes: DataFrame, start: LogPosition | None) -> DataFrame:
    """Return the changes strictly after ``start``, or all changes if it is None."""
    return changes if start is None else changes.filter(is_after(start))


def get_latest_position(changes: DataFrame) -> LogPosition | None:
    """Return the log position of the latest change, or None if there are no changes."""
    (latest,) = changes.agg(F.max_by(F.struct(*LOG_POSITION), position())).first()
    return latest and LogPosition(*latest)


def _to_change_events(
    images: DataFrame, table: TableSpec, op: Column, log_position: LogPosition
) -> DataFrame:
    """Convert keys and row images to change events stamped with the current time."""
    return images.select(
        *table.key,
        F.lit(table.database).alias("db_name"),
        F.lit(table.name).alias("table_name"),
        op.alias("op"),
        "before_row",
        "after_row",
        F.lit(log_position.log_file).alias("log_file"),
        F.lit(log_position.log_pos).cast("long").alias("log_pos"),
        F.lit(log_position.log_row).alias("log_row"),
        to_utc_ntz(F.current_timestamp()).alias("changed_at"),
    )


def _select_row_images(
    rows: DataFrame, table: TableSpec, image_column: str
) -> DataFrame:
    return rows.select(*table.key, F.struct(*table.fields).alias(image_column))


def _with_insert_images(rows: DataFrame, table: TableSpec) -> DataFrame:
    null_image = F.lit(None).cast(table.image_type)
    return rows.withColumns(
        {"before_row": null_image, "after_row": F.struct(*table.fields)}
    )


def snapshot_changes(
    rows: DataFrame, table: TableSpec, log_position: LogPosition = LOG_START
) -> DataFrame:
    """Convert every row to a snapshot read event at ``log_position``."""
    return _to_change_events(
        _with_insert_images(rows, table), table, F.lit(READ), log_position
    )


def range_snapshot_changes(rows: DataFrame, table: TableSpec) -> DataFrame:
    """Convert every row to a snapshot read event at its own ``log_file`` and ``log_pos``."""
    log_position = LogPosition(F.col("log_file"), F.col("log_pos"))
    return _to_change_events(
        _with_insert_images(rows, table), table, F.lit(READ), log_position
    )


def capture_inserts(
    rows: DataFrame,
    table: TableSpec,
    after_id: int | None,
    log_file: str = AFTER_SNAPSHOT.log_file,
) -> DataFrame:
    """Emit inserts for rows whose auto-increment key exceeds ``after_id``, using it as ``log_pos``.

    This needs no binlog access, and the filter is pushed down to the scan. It assumes that ids
    become visible in order, and it does not capture updates or deletes.
    """
    (key,) = table.key
    new_rows = rows if after_id is None else rows.filter(F.col(key) > after_id)
    inserts = _to_change_events(
        _with_insert_images(new_rows, table),
        table,
        F.lit(INSERT),
        LogPosition(log_file, 0),
    )
    return inserts.withColumn("log_pos", F.col(key).cast("long"))


def diff_changes(
    old_rows: DataFrame,
    new_rows: DataFrame,
    table: TableSpec,
    log_position: LogPosition = AFTER_SNAPSHOT,
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old_rows`` into ``new_rows``.

    Give each run a ``log_position`` after all previous changes, so that consumers apply it last.
    """
    before = F.col("before_row")
    after = F.col("after_row")
    joined = _select_row_images(old_rows, table, "before_row").join(
        _select_row_images(new_rows, table, "after_row"), list(table.key), "full"
    )
    op = (
        F.when(before.isNull(), INSERT)
        .when(after.isNull(), DELETE)
        .when(images_differ(before, after, table.fields), UPDATE)
    )
    return _to_change_events(joined.filter(op.isNotNull()), table, op, log_position)
