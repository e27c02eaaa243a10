"""Audits of the server's change log. Duplicate changes are counted once unless stated otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.images import affected_image, changed_fields, images_differ
from rowtide.functions.money import cents
from rowtide.functions.positions import (
    DELETE,
    INSERT,
    READ,
    UPDATE,
    LogPosition,
    log_file_sort_key,
    log_order,
)
from rowtide.operators.capture import filter_changes_after, is_captured, route_topics
from rowtide.operators.ordered import lag_scan, scan_groups
from rowtide.schemas import ACTIVITY, LOG_POSITION, TABLE_NAME
from rowtide.spec import TableSpec


def field_changes(changes: DataFrame) -> DataFrame:
    """Return the changed fields and price delta for each update to an activity row."""
    before = F.col("before_row")
    after = F.col("after_row")
    delta = (cents(after["product_price"]) - cents(before["product_price"])) / 100
    updates = changes.filter(F.col("op") == UPDATE).select(
        *TABLE_NAME,
        "id",
        *LOG_POSITION,
        changed_fields(before, after, ACTIVITY.fields).alias("changed_fields"),
        delta.alias("price_delta"),
    )
    return updates.distinct()


def bulk_statements(
    changes: DataFrame, table: TableSpec, min_rows: int = 5
) -> DataFrame:
    """Find statements that wrote at least ``min_rows`` distinct rows, such as bulk updates.

    Changes from the same statement share a table, ``log_file`` and ``log_pos``.
    """
    statement_key = ["log_pos", "log_file", *TABLE_NAME]
    op_by_column = {"n_inserts": INSERT, "n_updates": UPDATE, "n_deletes": DELETE}
    writes = (
        changes.filter(F.col("op") != READ).drop("before_row", "after_row").distinct()
    )
    statement_stats = writes.groupBy(*statement_key).agg(
        F.count_distinct(*table.key).alias("n_ids"),
        *(
            F.count_if(F.col("op") == op).alias(name)
            for name, op in op_by_column.items()
        ),
        F.min("changed_at").alias("started_at"),
    )
    return statement_stats.filter(F.col("n_ids") >= min_rows).select(
        *TABLE_NAME, "log_file", "log_pos", "n_ids", *op_by_column, "started_at"
    )


def capture_coverage(
    changes: DataFrame,
    table: TableSpec,
    databases: str | None,
    tables: str | None,
    prefix: str,
) -> DataFrame:
    """Report whether the include lists capture each logged table, with its topic and volume."""
    deduplicated = changes.select(
        *TABLE_NAME, *table.key, "op", *LOG_POSITION
    ).distinct()
    table_counts = deduplicated.groupBy(*TABLE_NAME).agg(
        F.count("*").alias("n_changes"), F.count_distinct(*table.key).alias("n_ids")
    )
    captured = is_captured(databases, tables)
    return route_topics(table_counts, prefix).select(
        *TABLE_NAME,
        captured.alias("captured"),
        F.when(captured, F.col("topic")).alias("topic"),
        "n_changes",
        "n_ids",
    )


def find_chain_breaks(changes: DataFrame, table: TableSpec) -> DataFrame:
    """Find changes inconsistent with the row's previous change, indicating a missing change."""
    op = F.col("op")
    previous_op = F.col("previous_op")
    with_previous = scan_groups(
        changes.drop("changed_at").distinct(),
        [*table.key, *TABLE_NAME],
        log_order(),
        {"previous_op": lag_scan("op"), "_left_as": lag_scan("after_row")},
        like=changes,
    )
    observed_image = F.when(op == READ, F.col("after_row")).otherwise(
        F.col("before_row")
    )
    problem = (
        F.when(previous_op == DELETE, F.when(op != INSERT, "missing_insert"))
        .when(op == INSERT, "missing_delete")
        .when(
            images_differ(F.col("_left_as"), observed_image, table.fields),
            "missing_update",
        )
    )
    return with_previous.filter(previous_op.isNotNull() & problem.isNotNull()).select(
        *TABLE_NAME,
        *table.key,
        "op",
        *LOG_POSITION,
        "previous_op",
        problem.alias("problem"),
    )


def find_hot_keys(changes: DataFrame, support: float = 0.004) -> DataFrame:
    """Find ids, users and products whose share of an activity table's changes exceeds ``support``.

    Duplicate changes are counted because they add load. The first pass keeps ``1 / support``
    frequent-item candidates per dimension, with no false negatives. The second counts only those
    candidates, so the billions of other values are never shuffled.
    """
    image = affected_image()
    values = changes.select(
        "id", *(image[name].alias(name) for name in ("user_id", "product_id"))
    )
    candidates = values.freqItems(values.columns, support).first()
    candidate_values = values.select(
        *(
            F.when(F.col(name).isin(items), F.col(name)).alias(name)
            for name, items in zip(values.columns, candidates)
        ),
    )
    unpivoted = candidate_values.unpivot(
        [], candidate_values.columns, "dimension", "hot_value"
    ).dropna()
    counts = unpivoted.groupBy("dimension", "hot_value").agg(
        F.count("*").alias("approx_count")
    )
    return counts.filter(F.col("approx_count") > support * values.count())


def capture_backlog(
    changes: DataFrame, table: TableSpec, saved_position: LogPosition | None
) -> DataFrame:
    """Report each table's backlog size and start time after a connector's ``saved_position``.

    The server must retain its log from ``oldest_log_file`` onward, or the pending changes can never
    be published.
    """
    pending = filter_changes_after(changes, saved_position).select(
        *TABLE_NAME, *table.key, "op", *LOG_POSITION, "changed_at"
    )
    per_file = (
        pending.distinct()
        .groupBy(*TABLE_NAME, "log_file")
        .agg(
            F.count("*").alias("n_pending"), F.min("changed_at").alias("pending_since")
        )
    )
    return per_file.groupBy(*TABLE_NAME).agg(
        F.sum("n_pending").alias("n_pending"),
        F.min("pending_since").alias("pending_since"),
        F.min_by("log_file", log_file_sort_key(F.col("log_file"))).alias(
            "oldest_log_file"
        ),
        F.count("*").alias("n_log_files"),
    )
