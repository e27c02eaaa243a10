"""Jobs that derive historical tables from the change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import history
from rowtide.schemas import ACTIVITY, change_schema
from rowtide.sources.results import replace_result
from rowtide.sources.tables import Location, read_table
from rowtide.spec import TableSpec


def write_row_history(
    spark: SparkSession, log: Location, target: str, table: TableSpec = ACTIVITY
) -> DataFrame:
    """Write every version of each logged row with its validity interval (SCD Type 2)."""
    versions = history.row_history(read_table(spark, log, change_schema(table)), table)
    return replace_result(versions, target)


def write_daily_feed(
    spark: SparkSession, log: Location, target: str, table: TableSpec = ACTIVITY
) -> DataFrame:
    """Write one net change per row per day, partitioned by date, for downstream loads."""
    feed = history.net_changes_daily(
        read_table(spark, log, change_schema(table)), table
    )
    return replace_result(feed, target, ["change_date"])


def archive_deleted_rows(
    spark: SparkSession, log: Location, target: str, table: TableSpec = ACTIVITY
) -> DataFrame:
    """Write the last version of each deleted row, excluding primary key updates."""
    deleted = history.get_deleted_rows(
        read_table(spark, log, change_schema(table)), table
    )
    return replace_result(deleted, target)


def roll_back(
    spark: SparkSession,
    source: Location,
    log: Location,
    target: str,
    since: datetime,
    table: TableSpec = ACTIVITY,
) -> DataFrame:
    """Write a copy of a table with all changes made at or after ``since`` rolled back."""
    source_df = read_table(spark, source, table.schema)
    changes = read_table(spark, log, change_schema(table))
    restored_df = history.undo_changes(source_df, changes, table, since)
    return replace_result(restored_df, target)
