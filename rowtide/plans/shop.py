"""Access to the plans' input tables, and the shop's capture settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowtide import schemas
from rowtide.operators.capture import filter_table_changes
from rowtide.operators.decode import filter_change_messages
from rowtide.schemas import ACTIVITY
from rowtide.scratch import scratch_folder
from rowtide.sources.tables import append_rows, read_table, ensure_parallelism

# Include lists for the shop's capture job: the activity log and its numbered shards.
CAPTURED_DATABASES = "shop"
CAPTURED_TABLES = "shop[.]user_activity_log,shop[.]user_activity_log_[0-9]+"

TABLES = {
    "product_catalog": schemas.CATALOG,
    "activity_inbox": schemas.INBOX,
    "activity_dump": schemas.dump_schema(ACTIVITY),
    "user_activity_log": ACTIVITY.schema,
    "row_changes": schemas.change_schema(ACTIVITY),
    "change_messages": schemas.MESSAGES,
    "activity_replica": schemas.replica_schema(ACTIVITY),
    "schema_history": schemas.SCHEMA_HISTORY,
    "capture_offsets": schemas.OFFSETS,
    "source_copies": schemas.SOURCE_COPIES,
    "change_feed": schemas.feed_schema(ACTIVITY),
    "range_reads": schemas.RANGE_READS,
    "range_rows": schemas.range_rows_schema(ACTIVITY),
}


@dataclass(frozen=True)
class ShopData:
    """A data directory that stores each of ``TABLES`` as a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a full table using its declared schema."""
        return read_table(self.spark, self.path(name), TABLES[name])

    def activity(self) -> DataFrame:
        """Read the activity log."""
        return self.read(ACTIVITY.name)

    def activity_changes(self) -> DataFrame:
        """Read the activity log's change events."""
        return filter_table_changes(self.read("row_changes"), ACTIVITY)

    def messages(self) -> DataFrame:
        """Read archived messages from all topics."""
        return ensure_parallelism(self.read("change_messages"), "msg_offset")

    def row_messages(self) -> DataFrame:
        """Read archived messages from the row change topics."""
        return filter_change_messages(self.messages(), schemas.TOPIC_PREFIX)

    def output(self, label: str) -> str:
        """Return a new scratch path for job output."""
        return scratch_folder(self.spark, label)

    def working_copy(self, name: str) -> str:
        """Create a scratch copy of a table for a job to append to and return its path."""
        copy_path = self.output(name)
        append_rows(self.read(name), copy_path)
        return copy_path
