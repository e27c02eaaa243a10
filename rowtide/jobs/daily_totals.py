"""An incrementally refreshed summary table that aggregates a replica by date and event type."""

from collections.abc import Collection
from datetime import date, datetime, time
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.analytics.summaries import daily_totals
from rowtide.functions.clock import time_range_filter
from rowtide.functions.positions import log_order
from rowtide.operators.capture import filter_table_changes
from rowtide.operators.ordered import last_per_group
from rowtide.operators.replay import (
    as_replica_rows,
    exclude_deletes,
    preview_replica_merge,
)
from rowtide.operators.skew import fits_broadcast, lookup_join
from rowtide.schemas import ACTIVITY, change_schema, replica_schema
from rowtide.scratch import materialize
from rowtide.sources.partitions import Partition
from rowtide.sources.stored import StoredTable
from rowtide.sources.tables import Location, read_table


def build_daily_totals(
    spark: SparkSession, replica: Location, target: str
) -> DataFrame:
    """Write counts and price totals of live replica rows per event type, partitioned by date."""
    live_df = exclude_deletes(read_table(spark, replica, replica_schema(ACTIVITY)))
    return (
        StoredTable(spark, target, ["event_date"]).replace(daily_totals(live_df)).read()
    )


def refresh_daily_totals(
    spark: SparkSession, replica: Location, log: Location, target: str
) -> DataFrame:
    """Incrementally update the stored totals to reflect merging ``log`` into the replica.

    Run this before the merge, while the replica still has the changed rows' previous dates. Only
    affected dates are recomputed, and only partitions whose totals differ are overwritten, so the
    job is idempotent. Returns the changed groups with their old and new totals.
    """
    summary = StoredTable(spark, target, ["event_date"])
    replica_df = read_table(spark, replica, replica_schema(ACTIVITY))
    changes = filter_table_changes(
        read_table(spark, log, change_schema(ACTIVITY)), ACTIVITY
    )
    updates = last_per_group(as_replica_rows(changes, ACTIVITY), ["id"], log_order())
    updates = materialize(updates, "updates")
    ids = updates.select("id")
    candidates = (
        replica_df.join(F.broadcast(ids), "id", "left_semi")
        if fits_broadcast(ids)
        else replica_df
    )
    net_changes = materialize(
        preview_replica_merge(candidates, updates, ACTIVITY), "effects"
    )

    event_times = F.array("before_row.event_time", "after_row.event_time")
    dates_df = net_changes.select(
        F.explode(event_times.cast("array<date>")).alias("event_date")
    )
    affected_dates = summary.partitions_of(dates_df)
    live_df = exclude_deletes(replica_df).withColumn(
        "event_date", F.col("event_time").cast("date")
    )
    affected_df = live_df.filter(
        _date_range_filter(affected_dates) & summary.is_in(affected_dates)
    )
    unchanged_df = lookup_join(
        affected_df, net_changes.select("id"), ["id"], "left_anti"
    )
    upserts = net_changes.filter(F.col("after_row").isNotNull()).select("after_row.*")
    new_totals = daily_totals(
        unchanged_df.select(*ACTIVITY.fields).unionByName(upserts)
    )

    new_totals = materialize(new_totals, "restated")
    differences = _diff_totals(summary.read(affected_dates), new_totals)
    changed_dates = summary.partitions_of(differences)
    summary.replace_partitions(
        new_totals.filter(summary.is_in(changed_dates)), changed_dates
    )
    return differences


def _date_range_filter(dates: Collection[Partition]) -> Column:
    """Build an ``event_time`` range filter covering the dates, so the scan can skip other files."""
    days = sorted(date.fromisoformat(day) for (day,) in dates if day is not None)
    ranges = []
    for _, group in groupby(
        enumerate(days), lambda item: item[1].toordinal() - item[0]
    ):
        group = [day for _, day in group]
        ranges.append(
            (
                datetime.combine(group[0], time.min),
                datetime.combine(group[-1], time.max),
            )
        )
    in_range = time_range_filter(F.col("event_time"), ranges)
    return in_range | F.isnull("event_time") if (None,) in dates else in_range


def _diff_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    def prefix_metrics(totals: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {
            "n_events": f"{prefix}_events",
            "total_price": f"{prefix}_total",
        }
        return totals.withColumnsRenamed(column_mapping)

    metrics = ["old_events", "new_events", "old_total", "new_total"]
    unioned = prefix_metrics(old, "old").unionByName(
        prefix_metrics(new, "new"), allowMissingColumns=True
    )
    paired = unioned.groupBy("event_date", "event_type").agg(
        *(F.max(c).alias(c) for c in metrics)
    )
    return paired.fillna(0, metrics).filter(
        (F.col("old_events") != F.col("new_events"))
        | (F.col("old_total") != F.col("new_total"))
    )
