"""Streaming traffic metrics over the actions in the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.functions.clock import floor_hour
from rowtide.functions.events import is_event_type
from rowtide.functions.money import total_cents
from rowtide.functions.text import finite_or_null
from rowtide.operators.ingest import attach_product, stamp_event_time
from rowtide.operators.ordered import top_n_per_group
from rowtide.schemas import CATALOG, INBOX, VIEW
from rowtide.sources.stored import BatchId, StoredTable
from rowtide.sources.tables import Location, read_table, stream_table
from rowtide.streaming.batches import start_batches
from rowtide.streaming.ledger import DeduplicatingTable
from rowtide.streaming.totals import add_up

_HOUR_AND_TYPE = ("hour_start", "event_type")
_HOURLY_METRICS_SCHEMA = (
    "hour_start timestamp_ntz, event_type string, "
    "n_actions bigint, n_users bigint, n_unpriced bigint, cents double"
)


def stream_actions(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the inbox as a stream and add each action's ``event_time``."""
    return stamp_event_time(stream_table(spark, inbox, INBOX)).drop(
        "occurred_at", "received_at"
    )


def track_hourly_activity(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    catalog: Location,
    target: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain action counts, exact distinct users and catalog value per hour and event type.

    Read the metrics with :func:`read_hourly_activity`. An action counts as unpriced unless it has
    a catalog price that the activity log can store (a finite float).
    """
    valid_actions = stream_actions(spark, inbox).filter(F.col("event_type").isNotNull())
    actions = valid_actions.withColumn("hour_start", floor_hour(F.col("event_time")))
    dedup_key = ["user_id", *_HOUR_AND_TYPE]
    seen = DeduplicatingTable(
        actions.select(*dedup_key), f"{target}/_seen", dedup_key, "hour_start"
    )
    metrics = StoredTable(spark, target).create(
        StructType.fromDDL(_HOURLY_METRICS_SCHEMA)
    )

    def update_metrics(batch_df: DataFrame, batch_id: BatchId) -> None:
        price = F.col("product_price")
        is_priced = finite_or_null(price.cast("float")).isNotNull()
        enriched = attach_product(batch_df, read_table(spark, catalog, CATALOG))
        totals = enriched.groupBy(*_HOUR_AND_TYPE).agg(
            F.count("*").alias("n_actions"),
            F.count_if(~is_priced).alias("n_unpriced"),
            total_cents(F.when(is_priced, F.round(price, 2))).alias("cents"),
        )
        new_users = seen.first_seen(batch_df.select(*dedup_key).dropna(), batch_id)
        user_counts = new_users.groupBy(*_HOUR_AND_TYPE).agg(
            F.count("*").alias("n_users")
        )
        increments = totals.unionByName(user_counts, allowMissingColumns=True).fillna(0)
        metrics.replace(add_up(metrics.read(), increments, _HOUR_AND_TYPE), batch_id)

    return start_batches(actions, update_metrics, checkpoint, available_now)


def read_hourly_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the metrics from :func:`track_hourly_activity`, converting cents to currency units."""
    metrics = StoredTable(spark, path).read()
    return metrics.withColumn("total_price", F.col("cents") / 100).drop("cents")


def track_trending_products(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    target: str,
    places: int = 3,
    window: str = "1 hour",
    slide: str = "15 minutes",
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain the top ``places`` products by view count for each sliding window.

    Counts only increase, so only a window's previous top products and those updated in the
    current batch need to be re-ranked.
    """
    views = stream_actions(spark, inbox).filter(
        is_event_type(VIEW) & F.col("product_id").isNotNull()
    )
    counts = (
        views.groupBy(F.window("event_time", window, slide), "product_id")
        .agg(F.count("*").alias("n_views"))
        .select(F.col("window.start").alias("window_start"), "product_id", "n_views")
    )
    ranking = StoredTable(spark, target).create(_top_products(counts, places).schema)

    def update_ranking(updates: DataFrame, _: BatchId) -> None:
        ranking.replace(
            _top_products(ranking.read().drop("place").unionByName(updates), places)
        )

    return start_batches(counts, update_ranking, checkpoint, available_now, "update")


def _top_products(candidates: DataFrame, places: int) -> DataFrame:
    latest = candidates.groupBy("window_start", "product_id").agg(
        F.max("n_views").alias("n_views")
    )
    ranked = top_n_per_group(
        latest, ["window_start"], [F.desc("n_views"), "product_id"], places
    )
    return ranked.select("window_start", "place", "product_id", "n_views")
