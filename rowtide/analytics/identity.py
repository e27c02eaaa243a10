"""Identity resolution: find ids in the change log that refer to the same row or person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.positions import (
    DELETE,
    INSERT,
    UPDATE,
    position_order_desc,
    position,
)
from rowtide.operators.graph import connected_components, resolve_chains
from rowtide.operators.ordered import running_min, scan_groups
from rowtide.operators.skew import salted_join
from rowtide.schemas import GUEST_USER, LOG_POSITION, TABLE_NAME
from rowtide.scratch import materialize


def find_key_changes(changes: DataFrame) -> DataFrame:
    """Find primary key changes: log positions with one delete and one insert of different ids."""
    deleted_id = F.when(F.col("op") == DELETE, F.col("id"))
    inserted_id = F.when(F.col("op") == INSERT, F.col("id"))
    by_position = changes.filter(F.col("op").isin(DELETE, INSERT)).groupBy(
        *TABLE_NAME, *LOG_POSITION
    )
    id_pairs = by_position.agg(
        F.when(F.min(deleted_id) == F.max(deleted_id), F.min(deleted_id)).alias(
            "old_id"
        ),
        F.when(F.min(inserted_id) == F.max(inserted_id), F.min(inserted_id)).alias(
            "new_id"
        ),
    )
    return id_pairs.filter(F.col("old_id") != F.col("new_id"))


def build_id_lineage(changes: DataFrame) -> DataFrame:
    """Return each primary key change with the row's ``final_id`` and the ``n_moves`` to reach it.

    A key change's successor is the next change whose old id matches its new id. Chains follow log
    order, so they terminate even if a row reverts to an earlier id.
    """
    key_changes = materialize(find_key_changes(changes), "key-moves")
    # Explode each key change into two rows: outgoing from its old id and incoming to its new id.
    endpoints = key_changes.select(
        "*",
        F.struct(position().alias("position"), *TABLE_NAME).alias("node"),
        F.explode(F.array("old_id", "new_id")).alias("id"),
    )
    is_outgoing = F.col("id") == F.col("old_id")
    successor_scan = {"successor": running_min(F.when(is_outgoing, F.col("node")))}
    incoming = scan_groups(
        endpoints, ["id", *TABLE_NAME], position_order_desc(), successor_scan
    ).filter(~is_outgoing)
    return resolve_chains(incoming.withColumnRenamed("id", "outcome")).select(
        *key_changes.columns,
        F.col("outcome").alias("final_id"),
        F.col("length").alias("n_moves")
    )


def find_linked_accounts(
    changes: DataFrame, shared_account: int = GUEST_USER
) -> DataFrame:
    """Group users linked by updates that reassigned activity, keyed by their lowest ``user_id``.

    Edges involving ``shared_account`` are excluded because unrelated people use it.
    """
    edges = changes.filter(F.col("op") == UPDATE).select(
        F.col("before_row.user_id").alias("a"), F.col("after_row.user_id").alias("b")
    )
    valid_edges = edges.filter(
        (F.col("a") != shared_account) & (F.col("b") != shared_account)
    )
    components = connected_components(valid_edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    with_group_size = salted_join(components, group_sizes, ["group_id"], "inner")
    return with_group_size.select("user_id", "group_id", "group_size")
