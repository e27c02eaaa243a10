"""Offset storage: the log position up to which each CDC job has published."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rowtide.functions.clock import to_utc_ntz
from rowtide.functions.positions import LogPosition
from rowtide.schemas import LOG_POSITION, OFFSETS
from rowtide.sources.tables import append_rows, read_table_if_present


def saved_position(
    spark: SparkSession, offsets_path: str, connector: str
) -> LogPosition | None:
    """Return the connector's last committed log position, or None if it has none or was reset."""
    commits_df = read_table_if_present(spark, offsets_path, OFFSETS).filter(
        F.col("connector") == connector
    )
    latest = commits_df.agg(F.max_by(F.struct(*LOG_POSITION), "commit_no")).first()[0]
    return None if latest is None or None in tuple(latest) else LogPosition(*latest)


def save_position(
    spark: SparkSession, offsets_path: str, connector: str, position: LogPosition
) -> None:
    """Record that the connector has published the log up to ``position``."""
    commit_df = read_table_if_present(spark, offsets_path, OFFSETS).agg(
        (F.coalesce(F.max("commit_no"), F.lit(0)) + 1).alias("commit_no"),
        F.lit(connector).alias("connector"),
        *(F.lit(value).alias(name) for name, value in position._asdict().items()),
        to_utc_ntz(F.current_timestamp()).alias("saved_at"),
    )
    append_rows(commit_df.to(OFFSETS), offsets_path)
