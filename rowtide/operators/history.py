"""Derive row versions, net changes, deleted rows and rollbacks from a change log.

The log may contain multiple tables that share ``table``'s schema. Duplicate changes count once.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.clock import wall_clock
from rowtide.functions.images import images_differ
from rowtide.functions.positions import DELETE, INSERT, READ, UPDATE, log_order
from rowtide.operators.capture import filter_table_changes
from rowtide.operators.ordered import (
    first_per_group,
    lead_scan,
    running_count,
    scan_groups,
    sort_key,
)
from rowtide.operators.skew import salted_join
from rowtide.schemas import LOG_POSITION, TABLE_NAME
from rowtide.spec import TableSpec


def row_history(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return every version of each row with its validity interval (SCD Type 2).

    A delete closes the previous version without creating a new one. Clocks can run backwards, so
    ``valid_to`` may precede ``valid_from``; ``version_no`` is the authoritative order.
    """
    is_version = F.col("op") != DELETE
    versioned = scan_groups(
        changes.drop("before_row").distinct(),
        [*table.key, *TABLE_NAME],
        log_order(),
        {"version_no": running_count(is_version), "valid_to": lead_scan("changed_at")},
        like=changes,
    )
    return versioned.filter(is_version).select(
        *TABLE_NAME,
        *table.key,
        "version_no",
        "op",
        "after_row.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def net_changes_daily(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Collapse each row's changes into one net insert, update or delete per day.

    Rows that were inserted and then deleted that day, or that have no net change, are omitted.
    """
    writes = changes.filter(F.col("op") != READ).distinct()
    daily_changes = (
        writes.withColumn("_order", sort_key(log_order()))
        .groupBy(
            *table.key,
            *TABLE_NAME,
            F.col("changed_at").cast("date").alias("change_date"),
        )
        .agg(
            F.min_by(F.struct("op", "before_row"), "_order").alias("_first"),
            F.max_by(F.struct("op", "after_row"), "_order").alias("_last"),
            F.count("*").alias("n_changes"),
        )
    )
    before = F.col("_first.before_row")
    after = F.col("_last.after_row")
    existed_before = F.col("_first.op") != INSERT
    exists_after = F.col("_last.op") != DELETE
    net_op = (
        F.when(exists_after & ~existed_before, INSERT)
        .when(existed_before & ~exists_after, DELETE)
        .when(exists_after & images_differ(before, after, table.fields), UPDATE)
    )
    return daily_changes.filter(net_op.isNotNull()).select(
        *TABLE_NAME,
        *table.key,
        "change_date",
        net_op.alias("net_op"),
        F.when(existed_before, before).alias("before_row"),
        F.when(exists_after, after).alias("after_row"),
        "n_changes",
    )


def undo_changes(
    df: DataFrame, changes: DataFrame, table: TableSpec, since: datetime
) -> DataFrame:
    """Return ``df`` with the table's changes at or after ``since`` rolled back.

    Each affected key reverts to the before image of its first such change, with ``restored`` set
    to true, or is removed if that change is an insert.
    """
    key_cols = list(table.key)
    should_roll_back = (F.col("op") != READ) & (
        F.col("changed_at") >= wall_clock(since)
    )
    rollback_changes = filter_table_changes(changes, table).filter(should_roll_back)
    rollback_changes = rollback_changes.select(
        *key_cols, "op", *LOG_POSITION, "before_row"
    )
    first_changes = first_per_group(rollback_changes, key_cols, log_order())
    restored = first_changes.filter(F.col("op") != INSERT).select(
        *key_cols, "before_row.*"
    )
    unchanged = df.join(first_changes, key_cols, "left_anti").select(*table.columns)
    return unchanged.withColumn("restored", F.lit(False)).unionByName(
        restored.withColumn("restored", F.lit(True))
    )


def get_deleted_rows(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Return the final before image of each row whose latest change is a delete.

    A delete at the same log position as an insert of another key is a primary key update and is
    excluded. ``inserted_at`` is the time of the row's latest insert, if the log contains one.
    """
    is_insert = F.col("op") == INSERT
    is_delete = F.col("op") == DELETE
    join_keys = [*LOG_POSITION, *TABLE_NAME]
    row_key = F.struct(*table.key)
    delete_event = F.struct(
        *LOG_POSITION, "before_row", F.col("changed_at").alias("deleted_at")
    )
    latest_deletes = (
        changes.select(
            *table.key,
            *TABLE_NAME,
            sort_key(log_order()).alias("_order"),
            F.when(is_delete, delete_event).alias("_delete"),
            F.when(is_insert, F.col("changed_at")).alias("inserted_at"),
        )
        .groupBy(*table.key, *TABLE_NAME)
        .agg(
            F.max_by("_delete", "_order").alias("_delete"),
            F.max_by(
                "inserted_at", F.when(F.col("inserted_at").isNotNull(), F.col("_order"))
            ).alias("inserted_at"),
        )
        .filter(F.col("_delete").isNotNull())
        .select(*TABLE_NAME, *table.key, "_delete.*", "inserted_at")
    )
    inserted_keys = (
        changes.filter(is_insert)
        .groupBy(*join_keys)
        .agg(F.min(row_key).alias("_lowest"), F.max(row_key).alias("_highest"))
    )
    is_key_update = (F.col("_lowest") != row_key) | (F.col("_highest") != row_key)
    return (
        salted_join(
            latest_deletes, inserted_keys, join_keys, like=changes.filter(is_delete)
        )
        .filter(F.col("_lowest").isNull() | ~is_key_update)
        .select(*TABLE_NAME, *table.key, "before_row.*", "inserted_at", "deleted_at")
    )
