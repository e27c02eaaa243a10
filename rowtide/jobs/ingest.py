"""Jobs that ingest rows into the activity table or copy it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import ingest
from rowtide.operators.generate import TrafficConfig, generate_activity
from rowtide.schemas import ACTIVITY, CATALOG, INBOX, dump_schema
from rowtide.scratch import materialize
from rowtide.sources.results import replace_result
from rowtide.sources.tables import (
    JdbcTable,
    Location,
    append_rows,
    read_table,
    read_table_if_present,
    ensure_parallelism,
)
from rowtide.spec import TableSpec


def ingest_activity(
    spark: SparkSession,
    inbox: Location,
    catalog: Location,
    target: Location,
    quarantine: Location,
) -> DataFrame:
    """Append raw shopping actions to the activity log.

    Each action gets its product's name and price, a timestamp in whole seconds and a sequential id.
    Actions that violate table constraints are appended to ``quarantine`` with their failing columns.
    Returns the newly added rows. A Parquet target must have no concurrent writers. A database
    assigns the ids itself, so concurrent writes to it are safe.
    """
    max_id = (
        ingest.get_max_id(read_table_if_present(spark, target, ACTIVITY.schema)) or 0
    )
    valid_df, rejected_df = ingest.prepare_actions(
        read_table(spark, inbox, INBOX), read_table(spark, catalog, CATALOG), max_id + 1
    )
    _append_idempotent(rejected_df, quarantine)
    drop_columns = (
        ("action_no", "id") if isinstance(target, JdbcTable) else ("action_no",)
    )
    append_rows(valid_df.drop(*drop_columns), target)
    return read_table(spark, target, ACTIVITY.schema).filter(F.col("id") > max_id)


def _append_idempotent(df: DataFrame, target: Location) -> None:
    """Append only rows missing from the target, so job retries do not create duplicates."""
    existing_df = read_table_if_present(df.sparkSession, target, df.schema)
    append_rows(df if existing_df.isEmpty() else df.exceptAll(existing_df), target)


def load_dump(
    spark: SparkSession,
    dump: Location,
    target: Location,
    quarantine: Location,
    table: TableSpec = ACTIVITY,
) -> DataFrame:
    """Bulk-load a text export into a table, enforcing its types, constraints and primary key.

    Source keys are preserved, so reloading the same lines is idempotent. Rejected lines are
    appended to ``quarantine`` with their raw text, unless already quarantined for the same reason.
    Returns every line's key and ``outcome``.
    """
    lines = ensure_parallelism(read_table(spark, dump, dump_schema(table)), "line_no")
    existing_df = read_table_if_present(spark, target, table.schema)
    # The outcomes depend on the target, so materialize them before writing to it.
    outcomes = materialize(
        ingest.classify_load_outcomes(lines, existing_df, table), "outcomes"
    )
    is_loaded = F.col("outcome") == ingest.LOADED
    _append_idempotent(
        outcomes.filter(~is_loaded).select("line_no", "raw.*", "outcome"), quarantine
    )
    append_rows(outcomes.filter(is_loaded).select(*table.columns), target)
    return outcomes.select("line_no", *table.key, "outcome")


def validate_dump(
    spark: SparkSession,
    dump: Location,
    valid: str,
    rejected: str,
    table: TableSpec = ACTIVITY,
) -> DataFrame:
    """Split a text export into a table of typed valid rows and a table of rejected lines.

    Rejected lines keep their raw text. Returns every line's ``is_valid`` and ``violations``.
    """
    lines = ensure_parallelism(read_table(spark, dump, dump_schema(table)), "line_no")
    valid_df, rejected_df = ingest.validate_rows(
        ingest.conform_lines(lines, table), table
    )
    valid_df = replace_result(valid_df.drop("raw"), valid)
    rejected_df = replace_result(
        rejected_df.select("line_no", "raw.*", "violations"), rejected
    )
    no_violations = F.array().cast("array<string>")
    passed_df = valid_df.select(
        "line_no", F.lit(True).alias("is_valid"), no_violations.alias("violations")
    )
    return passed_df.unionByName(
        rejected_df.select("line_no", F.lit(False).alias("is_valid"), "violations")
    )


def land_by_date(
    spark: SparkSession,
    source: Location,
    target: str,
    table: TableSpec = ACTIVITY,
    time_column: str = "event_time",
) -> DataFrame:
    """Copy a full table using its declared schema, partitioned by ``event_date``."""
    source_df = read_table(spark, source, table.schema)
    dated_df = source_df.withColumn("event_date", F.col(time_column).cast("date"))
    return replace_result(dated_df, target, ["event_date"])


def remove_duplicates(spark: SparkSession, source: Location, target: str) -> DataFrame:
    """Copy the activity log, removing duplicate records created by retries.

    Keeps the first of any rows that differ only in id. Returns the duplicates with their ``kept_id``.
    """
    source_df = read_table(spark, source, ACTIVITY.schema)
    duplicates = materialize(
        ingest.find_duplicate_rows(source_df, ACTIVITY.fields), "surplus"
    )
    replace_result(source_df.join(duplicates, "id", "left_anti"), target)
    return duplicates


def generate_load(
    spark: SparkSession,
    catalog: Location,
    target: str,
    row_count: int,
    start: datetime = TrafficConfig.start,
    seed: int = TrafficConfig.seed,
) -> DataFrame:
    """Write a reproducible table of synthetic activity for load testing."""
    df = generate_activity(
        read_table(spark, catalog, CATALOG), row_count, TrafficConfig(start, seed)
    )
    return replace_result(df, target)
