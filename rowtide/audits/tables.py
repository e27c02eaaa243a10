"""Audits of the activity table, its replica and the actions pending ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.clock import DAY, HOUR, MINUTE, seconds
from rowtide.functions.images import images_differ
from rowtide.functions.positions import DELETE
from rowtide.operators.ordered import preceding_max, scan_groups
from rowtide.operators.skew import lookup_join
from rowtide.schemas import PURCHASE
from rowtide.spec import TableSpec


def reconcile(
    source: DataFrame, replica: DataFrame, table: TableSpec, range_size: int = 1000
) -> DataFrame:
    """Compare a replica's live rows with the source table, per integer key range.

    Only ranges that are not ``in_sync`` need a new snapshot.
    """
    (key,) = table.key
    source_row = F.col("_source")
    replica_row = F.col("_replica")
    joined = source.select(key, F.struct(*table.fields).alias("_source")).join(
        replica.select(key, F.struct(*table.fields).alias("_replica")), key, "full"
    )
    is_mismatch = (
        source_row.isNotNull()
        & replica_row.isNotNull()
        & images_differ(source_row, replica_row, table.fields)
    )
    ranges = joined.groupBy(
        (F.col(key) - F.pmod(key, range_size)).alias("range_start")
    ).agg(
        F.count(source_row).alias("n_source"),
        F.count(replica_row).alias("n_replica"),
        F.count_if(replica_row.isNull()).alias("n_missing"),
        F.count_if(source_row.isNull()).alias("n_extra"),
        F.count_if(is_mismatch).alias("n_different"),
    )
    return ranges.withColumn(
        "in_sync", F.greatest("n_missing", "n_extra", "n_different") == 0
    )


def id_gaps(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Find gaps in an auto-increment ``id`` and count the ids in each that deletes account for.

    Existing and deleted ids share one ordered scan, which avoids enumerating gaps or a range join.
    """
    is_delete = F.col("is_delete")
    previous_id = F.col("below")
    existing_ids = rows.select("id", F.lit(False).alias("is_delete"))
    deleted_ids = changes.filter(F.col("op") == DELETE).select(
        "id", F.lit(True).alias("is_delete")
    )
    scanned = scan_groups(
        existing_ids.unionByName(deleted_ids.distinct()),
        [],
        ["id", "is_delete"],
        {"below": preceding_max(F.when(~is_delete, F.col("id")))},
        like=existing_ids.unionByName(deleted_ids),
    )
    in_or_after_gap = F.when(is_delete, F.col("id") > previous_id).otherwise(
        F.col("id") > previous_id + 1
    )
    gaps = (
        scanned.filter(in_or_after_gap)
        .groupBy((previous_id + 1).alias("gap_start"))
        .agg(
            (F.max(F.when(~is_delete, F.col("id"))) - 1).alias("gap_end"),
            F.count_if(is_delete).alias("n_deleted"),
        )
    )
    is_explained = F.col("gap_start") + F.col("n_deleted") > F.col("gap_end")
    return gaps.filter(F.col("gap_end").isNotNull()).withColumn(
        "explained", is_explained
    )


def catalog_mismatch(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find products missing from the catalog or whose denormalized name or price differs."""
    variant_counts = rows.groupBy("product_id", "product_name", "product_price").count()
    catalog_lookup = catalog.select(
        "product_id",
        F.lit(True).alias("listed"),
        F.col("product_name").alias("listed_name"),
        F.col("product_price").cast("float").alias("listed_price"),
    )

    def count_mismatches(event_col: str, catalog_col: str) -> Column:
        return F.sum(
            F.when(F.col(event_col) == F.col(catalog_col), 0).otherwise(F.col("count"))
        )

    products = (
        lookup_join(variant_counts, catalog_lookup, ["product_id"])
        .groupBy("product_id")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            F.sum("count").alias("n_rows"),
            count_mismatches("product_name", "listed_name").alias("n_other_name"),
            count_mismatches("product_price", "listed_price").alias("n_other_price"),
        )
    )
    return products.filter(F.greatest("n_other_name", "n_other_price") > 0)


def late_arrivals(
    actions: DataFrame,
    watermark_delays: Sequence[int] = (10, MINUTE, 10 * MINUTE, HOUR, DAY),
) -> DataFrame:
    """Count the actions a stream would drop under each watermark delay, given in seconds.

    An action's lateness is measured against the maximum event time received before it.
    """
    timestamped = actions.filter(F.col("occurred_at").isNotNull())
    # Sort actions with the same arrival time by event time so they cannot make each other late.
    order_by = ["received_at", "occurred_at", "action_no"]
    scanned = scan_groups(
        timestamped, [], order_by, {"newest": preceding_max("occurred_at")}
    )

    def count_late(delay: int) -> Column:
        is_late = F.col("newest") - F.col("occurred_at") > seconds(delay)
        return F.struct(
            F.lit(delay).alias("allowed_seconds"),
            F.count("*").alias("n_actions"),
            F.count_if(is_late).alias("n_late"),
            F.count_if(is_late & (F.col("event_type") == PURCHASE)).alias(
                "n_late_purchases"
            ),
        )

    return scanned.agg(
        F.array(*map(count_late, watermark_delays)).alias("rows")
    ).select(F.inline("rows"))
