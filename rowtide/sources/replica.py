"""A stored replica of a source table, kept in sync by applying its change events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.operators.replay import as_replica_rows, merge_replica_rows
from rowtide.schemas import MESSAGES, PARTITION_OFFSET, replica_schema
from rowtide.sources.keyed import KeyedTable
from rowtide.sources.stored import BatchId
from rowtide.spec import TableSpec


class Replica:
    """A table with one row per key ever seen, including its latest op and log position.

    Rows read from a topic also store their partition and offset, so ties between messages are
    broken deterministically regardless of which batches they arrive in.
    """

    def __init__(self, spark: SparkSession, path: str, table: TableSpec) -> None:
        schema = StructType(
            [*replica_schema(table), *(MESSAGES[name] for name in PARTITION_OFFSET)]
        )
        self._rows = KeyedTable(spark, path, schema, table.key, table.auto_increment)
        self._table = table

    def read(self) -> DataFrame:
        """Return the current rows, including a delete marker for each deleted key."""
        return self._rows.read().drop(*PARTITION_OFFSET)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the replica with ``df``."""
        null_offsets = {
            name: F.lit(None).cast(MESSAGES[name].dataType) for name in PARTITION_OFFSET
        }
        self._rows.replace(df.withColumns(null_offsets))

    def apply(self, changes_df: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert logged or decoded changes, ignoring any that are not newer than the stored row."""
        updates_df = as_replica_rows(changes_df, self._table)
        self._rows.merge(
            updates_df, partial(merge_replica_rows, table=self._table), batch
        )
