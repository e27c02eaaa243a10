"""Plans that replay a table through a streaming job, including a restart, and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.plans.shop import ShopData
from rowtide.schemas import ACTIVITY
from rowtide.sources.replica import Replica
from rowtide.sources.stored import StoredTable
from rowtide.streaming import carts, monitors, replicate, sessions, traffic
from rowtide.streaming.playback import StreamingJob, play_back

_ARRIVAL_TIME_COLUMNS = {
    "activity_inbox": "received_at",
    "row_changes": "changed_at",
    "change_messages": "appended_at",
}


def _run_streaming_job(
    data: ShopData, source: str, job: StreamingJob, **job_kwargs: str
) -> str:
    """Run ``job`` on the ``source`` table and return its output path."""
    target = data.output(job.__name__)
    play_back(
        data.read(source),
        _ARRIVAL_TIME_COLUMNS[source],
        job,
        target=target,
        **job_kwargs
    )
    return target


def replicate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the activity topic and return the replica, including delete markers."""
    data = ShopData(spark, data_dir)
    quarantine = data.output("quarantine")
    target = _run_streaming_job(
        data, "change_messages", replicate.replicate_stream, quarantine=quarantine
    )
    return Replica(spark, target, ACTIVITY).read()


def stream_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row version in the activity topic with its validity period and closing op."""
    data = ShopData(spark, data_dir)
    quarantine = data.output("quarantine")
    target = _run_streaming_job(
        data, "change_messages", replicate.maintain_row_history, quarantine=quarantine
    )
    return replicate.read_row_history(spark, target)


def stream_archive_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived message, tombstone and byte counts per topic and date."""
    target = _run_streaming_job(
        ShopData(spark, data_dir), "change_messages", replicate.archive_topics
    )
    return (
        replicate.read_archive(spark, target)
        .groupBy("topic", "append_date")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("msg_value").isNull()).alias("n_tombstones"),
            F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).alias(
                "value_bytes"
            ),
        )
    )


def stream_capture_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps of more than an hour without messages in each topic."""
    target = _run_streaming_job(
        ShopData(spark, data_dir), "change_messages", monitors.watch_capture_stalls
    )
    return StoredTable(spark, target).read()


def stream_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly read, insert, update and delete counts for each table in the change log."""
    target = _run_streaming_job(
        ShopData(spark, data_dir), "row_changes", monitors.track_change_volume
    )
    return StoredTable(spark, target).read()


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net purchases and revenue per product from the change log."""
    target = _run_streaming_job(
        ShopData(spark, data_dir), "row_changes", monitors.track_product_totals
    )
    return monitors.read_product_totals(spark, target)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbox event counts, user counts and catalog value per hour and event type."""
    data = ShopData(spark, data_dir)
    catalog = data.path("product_catalog")
    target = _run_streaming_job(
        data, "activity_inbox", traffic.track_hourly_activity, catalog=catalog
    )
    return traffic.read_hourly_activity(spark, target)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed products per one-hour window, sliding every 15 minutes."""
    target = _run_streaming_job(
        ShopData(spark, data_dir), "activity_inbox", traffic.track_trending_products
    )
    return StoredTable(spark, target).read()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize inbox events, merging sessions that late-arriving events connect."""
    target = _run_streaming_job(
        ShopData(spark, data_dir), "activity_inbox", sessions.track_sessions
    )
    return StoredTable(spark, target).read().drop("end_date")


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inbox add-to-cart event to every purchase of that item within the next hour."""
    target = _run_streaming_job(
        ShopData(spark, data_dir), "activity_inbox", carts.match_conversions
    )
    return StoredTable(spark, target).read()


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts that are non-empty after all inbox events have been processed."""
    target = _run_streaming_job(
        ShopData(spark, data_dir), "activity_inbox", carts.track_open_carts
    )
    open_carts_df = StoredTable(spark, target).read()
    return open_carts_df.select("user_id", "product_ids", "n_products", "last_added_at")
