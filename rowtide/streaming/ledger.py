"""Exact stream deduplication, with no limit on how far apart duplicates arrive.

Rows with the same deduplication key must be identical. Duplicates therefore share a timestamp, so
each batch is compared only with stored rows in the same date partitions and time ranges. In
contrast, ``dropDuplicates`` without a watermark would keep every key in executor state indefinitely.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.clock import time_range_filter
from rowtide.sources.results import ResultFolder
from rowtide.sources.stored import BatchId, StoredTable


def deduplicate_against_table(
    df: DataFrame,
    table: StoredTable | ResultFolder,
    key_cols: Sequence[str],
    time_col: str,
) -> DataFrame:
    """Deduplicate ``df`` on ``key_cols`` and drop rows already in the date-partitioned ``table``."""
    existing_partitions = table.partitions()
    time_ranges = df.groupBy(table.partition()).agg(F.min(time_col), F.max(time_col))
    scan_ranges = {
        tuple(partition): (min_time, max_time)
        for partition, min_time, max_time in (
            time_ranges.collect() if existing_partitions else []
        )
        if tuple(partition) in existing_partitions
    }
    stored = table.read(scan_ranges).filter(
        time_range_filter(F.col(time_col), list(scan_ranges.values()))
    )
    deduped = df.dropDuplicates(list(key_cols))
    return deduped.join(
        stored,
        [deduped[name].eqNullSafe(stored[name]) for name in key_cols],
        "left_anti",
    )


class DeduplicatingTable:
    """A date-partitioned stored table that deduplicates a stream's rows on write."""

    def __init__(
        self, stream: DataFrame, path: str, key_cols: Sequence[str], time_col: str
    ) -> None:
        self._identity, self._time = key_cols, time_col
        self._table = StoredTable(stream.sparkSession, path, ["date"])
        self._table.create(self._dated(stream).schema)

    def first_seen(self, batch_df: DataFrame, batch_id: BatchId) -> DataFrame:
        """Store and return a batch's previously unseen rows. A replay returns the same rows."""
        if not self._table.has_batch(batch_id):
            new_rows = deduplicate_against_table(
                self._dated(batch_df), self._table, self._identity, self._time
            )
            self._table.append(new_rows, batch_id)
        return self._table.read_last_write(batch_id.query)

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("date", F.col(self._time).cast("date"))
