"""Plans that cast, validate, generate and append activity rows."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.jobs import ingest as jobs
from rowtide.operators import generate, ingest
from rowtide.plans.shop import ShopData
from rowtide.schemas import ACTIVITY
from rowtide.sources import tables
from rowtide.sources.stored import StoredTable
from rowtide.streaming import ingest as streams
from rowtide.streaming.playback import play_back


def _max_activity_id(data: ShopData) -> int:
    return ingest.get_max_id(data.activity()) or 0


def ingest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid inbox actions to a copy of the activity log and return the new rows."""
    data = ShopData(spark, data_dir)
    return jobs.ingest_activity(
        spark,
        inbox=data.path("activity_inbox"),
        catalog=data.path("product_catalog"),
        target=data.working_copy("user_activity_log"),
        quarantine=data.output("quarantine"),
    )


def ingest_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the inbox with a restart and return one row with a new id per valid action."""
    data = ShopData(spark, data_dir)
    target_path = data.output("log")
    play_back(
        data.read("activity_inbox"),
        "received_at",
        streams.ingest_activity_stream,
        catalog=data.path("product_catalog"),
        target=target_path,
        quarantine=data.output("quarantine"),
        after_id=_max_activity_id(data),
    )
    return StoredTable(spark, target_path).read()


def load_activity_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text dump into a copy of the activity log and return each line's load status."""
    data = ShopData(spark, data_dir)
    target_path = data.working_copy("user_activity_log")
    return jobs.load_dump(
        spark, data.path("activity_dump"), target_path, data.output("quarantine")
    )


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the activity log partitioned by event date and read it back."""
    data = ShopData(spark, data_dir)
    return jobs.land_by_date(
        spark, data.path("user_activity_log"), data.output("dated"), ACTIVITY
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the dump's valid lines to a copy of the activity log and return the full copy.

    Source ids are replaced with new ones, so a line that was exported twice becomes two rows.
    """
    data = ShopData(spark, data_dir)
    lines_df = conform_rows(spark, data_dir).drop("id")
    first_id = _max_activity_id(data) + 1
    valid_df, _ = ingest.validate_rows(lines_df, ACTIVITY)
    records_df = ingest.assign_ids(valid_df, ["line_no"], first_id, like=lines_df)
    target_path = data.working_copy("user_activity_log")
    tables.append_rows(records_df.select(*ACTIVITY.columns), target_path)
    return tables.read_table(spark, target_path, ACTIVITY.schema)


def conform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the dump's lines to the activity log schema, setting unparseable values to null."""
    lines_df = tables.ensure_parallelism(
        ShopData(spark, data_dir).read("activity_dump"), "line_no"
    )
    return ingest.conform_rows(lines_df, ACTIVITY.schema, keep=["line_no"])


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the dump into valid and rejected lines and return each line's invalid columns."""
    data = ShopData(spark, data_dir)
    dump_path = data.path("activity_dump")
    return jobs.validate_dump(
        spark, dump_path, data.output("valid"), data.output("rejected")
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate ids in the dump, with their first and last line numbers."""
    line_aggs = [
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    ]
    violations_df = ingest.check_primary_key(
        conform_rows(spark, data_dir), ACTIVITY.key, *line_aggs
    )
    return violations_df.withColumnRenamed("n_rows", "n_lines")


def stamp_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inbox action its event time, at whole-second precision."""
    return ingest.stamp_event_time(ShopData(spark, data_dir).read("activity_inbox"))


def attach_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each inbox action with the product name and price from the catalog."""
    data = ShopData(spark, data_dir)
    return ingest.attach_product(
        data.read("activity_inbox"), data.read("product_catalog")
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to inbox actions in arrival order, after the activity log's maximum id."""
    data = ShopData(spark, data_dir)
    first_id = _max_activity_id(data) + 1
    return ingest.assign_ids(
        data.read("activity_inbox"), ["received_at", "action_no"], first_id
    )


def generate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate deterministic synthetic activity from the catalog, matching the real row count."""
    data = ShopData(spark, data_dir)
    catalog_df = data.read("product_catalog")
    return generate.generate_activity(
        catalog_df, data.activity().count(), generate.TrafficConfig()
    )


def stream_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream three seconds of synthetic activity, totalling about the real log's row count."""
    data = ShopData(spark, data_dir)
    target_path = data.output("synthetic")
    checkpoint_path = data.output("checkpoint")
    num_runs = 3
    catalog_df = data.read("product_catalog")
    rate = max(1, ceil(data.activity().count() / num_runs))
    stream_df = generate.stream_activity(
        catalog_df, rate, generate.TrafficConfig(), paced=False
    )
    for _ in range(num_runs):
        tables.append_stream(
            stream_df, target_path, checkpoint_path, available_now=True
        ).awaitTermination()
    return tables.read_table(spark, target_path, ACTIVITY.schema)
