"""Plans that decode topics and rebuild current and historical table state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from rowtide.functions.positions import LogPosition
from rowtide.jobs import archive, daily_totals, history, repair
from rowtide.jobs import replicate as jobs
from rowtide.operators import notices, replay
from rowtide.operators.anonymise import with_image_users
from rowtide.operators.capture import LOG_START
from rowtide.plans.shop import ShopData
from rowtide.schemas import ACTIVITY, TOPIC_PARTITION_OFFSET

RESTORE_POINT = datetime(2024, 3, 1)
INCIDENT_START = datetime(2024, 4, 15)
RETENTION_START = datetime(2024, 3, 30)
NEW_PARTITIONS = 64


def replay_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the activity topic and aggregate events, users and product value by event type."""
    return jobs.replay_event_summary(
        spark, ShopData(spark, data_dir).path("change_messages")
    )


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archived messages into typed change events, quarantining invalid messages."""
    data = ShopData(spark, data_dir)
    target_path = data.output("changes")
    quarantine_path = data.output("quarantine")
    changes_df = jobs.decode_topics(
        spark, data.path("change_messages"), target_path, quarantine_path
    )
    return changes_df.drop("appended_at")


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dead-letter table of undecodable archived messages and their rejection reasons."""
    data = ShopData(spark, data_dir)
    return jobs.fill_dead_letters(
        spark, data.path("change_messages"), data.output("dead-letters")
    )


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change log and return the current rows of every table."""
    return replay.apply_changes(ShopData(spark, data_dir).read("row_changes"), ACTIVITY)


def replicate_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current rows of every captured table from the archived topics."""
    data = ShopData(spark, data_dir)
    target_path = data.output("tables")
    quarantine_path = data.output("quarantine")
    return jobs.replicate_topics(
        spark, data.path("change_messages"), target_path, quarantine_path
    )


def merge_into_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a persisted copy of the stale replica and return the result."""
    data = ShopData(spark, data_dir)
    return _build_merged_replica(data, data.output("replica"))


def _build_merged_replica(data: ShopData, target: str) -> DataFrame:
    jobs.import_replica(data.spark, data.path("activity_replica"), target)
    return jobs.merge_into_replica(data.spark, data.path("row_changes"), target)


def repair_replica(
    spark: SparkSession, data_dir: str, at: LogPosition | None = None
) -> DataFrame:
    """Return the repairs needed for a caught-up copy of the replica to match the activity log.

    ``at`` is the server's log position when the activity log snapshot was taken. By default it is
    read from ``source_copies``. If no snapshot is recorded, it falls back to the start of the log:
    missing rows are inserted, none are overwritten, and a late change can override any repair.
    """
    data = ShopData(spark, data_dir)
    target_path = data.output("replica")
    _build_merged_replica(data, target_path)
    at = (
        at
        or repair.get_snapshot_position(spark, data.path("source_copies"))
        or LOG_START
    )
    repairs_df = repair.repair_replica(
        spark, data.path("user_activity_log"), target_path, at
    )
    return repairs_df.select("id", "op", "after_row.*")


def republish_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish and return the activity log changes that never reached the topic."""
    data = ShopData(spark, data_dir)
    changes_path = data.path("row_changes")
    archive_path = data.path("change_messages")
    return repair.republish_lost_changes(
        spark, changes_path, archive_path, data.output("topics")
    )


def table_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Restore the activity log from its topic as of ``moment``."""
    data = ShopData(spark, data_dir)
    return jobs.restore_as_of(
        spark, data.path("change_messages"), data.output("restored"), moment
    )


def replicate_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the activity log with ``channel``, a column present in only some schema versions."""
    data = ShopData(spark, data_dir)
    table_spec = ACTIVITY.with_columns(StructField("channel", StringType()))
    topics_path = data.path("change_messages")
    schema_history_path = data.path("schema_history")
    replica_df = jobs.replicate_all_versions(
        spark, topics_path, schema_history_path, data.output("table"), table_spec
    )
    return replica_df.select(*table_spec.columns, "schema_version")


def compact_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the topic archive, keeping the latest message for each row."""
    data = ShopData(spark, data_dir)
    target_path = data.output("compacted")
    quarantine_path = data.output("quarantine")
    return jobs.compact_archive(
        spark, data.path("change_messages"), target_path, quarantine_path
    )


def repartition_topics(
    spark: SparkSession, data_dir: str, partitions: int = NEW_PARTITIONS
) -> DataFrame:
    """Repartition the archive and return each message with its old and new partition and offset."""
    data = ShopData(spark, data_dir)
    output_paths = (
        data.output(label) for label in ("repartitioned", "offset-map", "quarantine")
    )
    repartitioned_df = archive.repartition_topics(
        spark, data.path("change_messages"), *output_paths, partitions
    )
    return repartitioned_df.select(
        "topic",
        F.col("partition_no").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"),
        "id",
        "op",
        F.isnull("msg_value").alias("tombstone"),
        F.col("old_partition_no").alias("partition_no"),
        F.col("old_msg_offset").alias("msg_offset"),
        "msg_value",
    )


def anonymise_inactive_users(
    spark: SparkSession, data_dir: str, active_since: datetime = RETENTION_START
) -> DataFrame:
    """Anonymise copies of the activity log, replica and archive; return the archive's messages."""
    data = ShopData(spark, data_dir)
    source_paths = map(
        data.path, ("user_activity_log", "activity_replica", "change_messages")
    )
    anonymised_df = archive.anonymise_inactive_users(
        spark, *source_paths, data.output("copies"), active_since
    )
    user_cols = ("before_user_id", "after_user_id")
    return with_image_users(anonymised_df).select(
        *TOPIC_PARTITION_OFFSET, *user_cols, "rewritten", "msg_value"
    )


def derive_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each schema version published to the schema topic and the changes it applies to."""
    data = ShopData(spark, data_dir)
    target_path = data.output("history")
    quarantine_path = data.output("quarantine")
    topics_path = data.path("change_messages")
    versions_df = archive.derive_schema_history(
        spark, topics_path, target_path, quarantine_path
    )
    return notices.describe_versions(versions_df, data.read("row_changes"))


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stale replica, refresh from the change log and return the changed groups."""
    data = ShopData(spark, data_dir)
    replica_path = data.path("activity_replica")
    target_path = data.output("daily-totals")
    daily_totals.build_daily_totals(spark, replica_path, target_path)
    return daily_totals.refresh_daily_totals(
        spark, replica_path, data.path("row_changes"), target_path
    )


def row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each row in the change log with its validity period (SCD Type 2)."""
    data = ShopData(spark, data_dir)
    return history.write_row_history(
        spark, data.path("row_changes"), data.output("history")
    )


def net_changes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the change log to one net insert, update or delete per row and day."""
    data = ShopData(spark, data_dir)
    return history.write_daily_feed(
        spark, data.path("row_changes"), data.output("feed")
    )


def deleted_rows_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the last known state of each row in the change log that was actually deleted."""
    data = ShopData(spark, data_dir)
    return history.archive_deleted_rows(
        spark, data.path("row_changes"), data.output("deleted")
    )


def undo_changes(
    spark: SparkSession, data_dir: str, since: datetime = INCIDENT_START
) -> DataFrame:
    """Return a copy of the activity log with changes at or after ``since`` rolled back."""
    data = ShopData(spark, data_dir)
    source_path = data.path("user_activity_log")
    changes_path = data.path("row_changes")
    return history.roll_back(
        spark, source_path, changes_path, data.output("repaired"), since
    )
