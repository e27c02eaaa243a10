"""Plans that audit the change log, topics, replica and tables."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.audits import change_log, tables, topics
from rowtide.jobs.ingest import remove_duplicates
from rowtide.operators.capture import filter_captured
from rowtide.operators.decode import decode_changes, filter_table_messages
from rowtide.operators.replay import (
    as_replica_rows,
    exclude_deletes,
    merge_replica_rows,
)
from rowtide.plans.shop import CAPTURED_DATABASES, CAPTURED_TABLES, ShopData
from rowtide.schemas import ACTIVITY, CONNECTOR, TOPIC_PREFIX
from rowtide.sources.offsets import saved_position


def field_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changed columns and price delta of each update in the change log."""
    return change_log.field_changes(ShopData(spark, data_dir).read("row_changes"))


def bulk_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statements in the change log that affected at least five rows."""
    return change_log.bulk_statements(
        ShopData(spark, data_dir).read("row_changes"), ACTIVITY
    )


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged tables the shop's include lists capture and how much they exclude."""
    changes_df = ShopData(spark, data_dir).read("row_changes")
    return change_log.capture_coverage(
        changes_df, ACTIVITY, CAPTURED_DATABASES, CAPTURED_TABLES, TOPIC_PREFIX
    )


def capture_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stopped capture job's unpublished backlog and the log files it still needs."""
    data = ShopData(spark, data_dir)
    captured_df = filter_captured(
        data.read("row_changes"), CAPTURED_DATABASES, CAPTURED_TABLES
    )
    saved_offset = saved_position(spark, data.path("capture_offsets"), CONNECTOR)
    return change_log.capture_backlog(captured_df, ACTIVITY, saved_offset)


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that imply a preceding insert, update or delete is missing from the log."""
    return change_log.find_chain_breaks(
        ShopData(spark, data_dir).read("row_changes"), ACTIVITY
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows, users and products that account for over 0.4% of the activity log's changes."""
    return change_log.find_hot_keys(ShopData(spark, data_dir).activity_changes())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity log changes that are missing from the topic or delivered more than once."""
    data = ShopData(spark, data_dir)
    delivered_df = decode_changes(
        filter_table_messages(data.messages(), ACTIVITY, TOPIC_PREFIX), ACTIVITY
    )
    return topics.audit_delivery(data.activity_changes(), delivered_df, ACTIVITY)


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, redeliveries and out-of-order changes per topic partition."""
    return topics.topic_health(
        ShopData(spark, data_dir).messages(), ACTIVITY, TOPIC_PREFIX
    )


def missing_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived deletes that are not followed by a tombstone."""
    return topics.missing_tombstones(ShopData(spark, data_dir).row_messages(), ACTIVITY)


def capture_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag between a change and its delivery to the topic, by hour."""
    changes_df = decode_changes(ShopData(spark, data_dir).row_messages(), ACTIVITY)
    return topics.capture_lag_hourly(changes_df, ACTIVITY)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 delivery lag per topic and day."""
    return topics.lag_quantiles(
        decode_changes(ShopData(spark, data_dir).row_messages(), ACTIVITY)
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each topic's row fields and JSON types, with their first and last occurrence."""
    return topics.detect_schema_drift(ShopData(spark, data_dir).row_messages())


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the caught-up replica against the activity log in buckets of 1,000 ids."""
    data = ShopData(spark, data_dir)
    updates_df = as_replica_rows(data.activity_changes(), ACTIVITY)
    merged_df = merge_replica_rows(data.read("activity_replica"), updates_df, ACTIVITY)
    return tables.reconcile(data.activity(), exclude_deletes(merged_df), ACTIVITY)


def id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the activity log's ids and report how much of each logged deletes explain."""
    data = ShopData(spark, data_dir)
    return tables.id_gaps(data.activity(), data.activity_changes())


def duplicate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated activity log and return the removed duplicates."""
    data = ShopData(spark, data_dir)
    return remove_duplicates(
        spark, data.path("user_activity_log"), data.output("cleaned")
    )


def catalog_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose logged names or prices differ from the current catalog."""
    data = ShopData(spark, data_dir)
    return tables.catalog_mismatch(data.activity(), data.read("product_catalog"))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inbox actions that watermarks from ten seconds to one day would drop."""
    return tables.late_arrivals(ShopData(spark, data_dir).read("activity_inbox"))
