"""Maintenance jobs for stored tables and results. Stop the target's writer before running them."""

from pyspark.sql import SparkSession

from rowtide.sources.results import list_stale_results
from rowtide.sources.stored import StoredTable


def compact_table(spark: SparkSession, target: str) -> None:
    """Compact the small folders that a stream has appended to a stored table."""
    StoredTable(spark, target).compact()


def list_retired_folders(spark: SparkSession, target: str) -> list[str]:
    """List the folders that a target no longer uses, for your retention job to delete."""
    return [
        *StoredTable(spark, target).retired_folders(),
        *list_stale_results(spark, target),
    ]
