"""User reports: sessionization, burst detection and RFM scoring."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.clock import HOUR, MINUTE, epoch_seconds, seconds
from rowtide.functions.events import is_event_type, purchase_price
from rowtide.functions.money import total_cents, total_price
from rowtide.operators.ordered import lag_scan, running_count, running_sum, scan_groups
from rowtide.schemas import PURCHASE
from rowtide.scratch import materialize

# Maximum inactivity gap within a session, in seconds.
SESSION_GAP = 30 * MINUTE


def user_sessions(rows: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate each user's events into sessions, split by more than ``gap`` idle seconds."""
    idle_time = F.col("event_time") - F.col("previous_time")
    is_session_start = idle_time.isNull() | (idle_time > seconds(gap))
    sessionized = scan_groups(
        rows,
        ["user_id"],
        ["event_time", "id"],
        {"previous_time": lag_scan("event_time")},
        {"session_no": running_count(is_session_start)},
    )
    return sessionized.groupBy("user_id", "session_no").agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("n_events"),
        F.count_distinct("product_id").alias("n_products"),
        F.max(F.when(is_session_start, F.col("product_id"))).alias("entry_product_id"),
        total_price(purchase_price()).alias("revenue"),
    )


def burst_users(
    rows: DataFrame, min_events: int = 20, window_seconds: int = MINUTE
) -> DataFrame:
    """Find users with at least ``min_events`` events within ``window_seconds``, such as scrapers.

    An event's ``load`` is the user's event count in the trailing window that ends with, and
    includes, the event's own second.
    """
    per_second = rows.groupBy(
        "user_id", epoch_seconds(F.col("event_time")).alias("second")
    ).agg(F.count("*").alias("n"), F.min("event_time").alias("event_time"))
    # Partition by time block, replicating the last seconds of each block into the next. This bounds
    # a window partition to one row per second of its block and overlap, even for a hot key.
    block_size = max(HOUR, window_seconds)
    event_block = F.floor(F.col("second") / block_size)
    last_block = F.floor((F.col("second") + window_seconds - 1) / block_size)
    trailing_window = (
        Window.partitionBy("user_id", "block")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    bursts = (
        per_second.withColumn("block", F.explode(F.sequence(event_block, last_block)))
        .withColumn("load", F.sum("n").over(trailing_window))
        .filter((F.col("block") == event_block) & (F.col("load") >= min_events))
    )
    return bursts.groupBy("user_id").agg(
        F.max("load").alias("peak_load"),
        F.min_by("event_time", F.struct(-F.col("load"), "second")).alias("peak_at"),
        F.sum("n").alias("n_burst_events"),
    )


def user_value(rows: DataFrame, n_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and revenue from 1 to ``n_buckets``.

    A score is ``1 + floor(n_buckets * p)``, where ``p`` is the fraction of buyers ranked strictly
    lower, so ties share a score. Recency is measured in days before the log's latest event.
    """
    day = F.col("event_time").cast("date")
    users = rows.groupBy("user_id").agg(
        F.max(day).alias("last_day"),
        F.max(F.when(is_event_type(PURCHASE), day)).alias("last_purchase"),
        F.count_if(is_event_type(PURCHASE)).alias("n_purchases"),
        total_cents(purchase_price()).alias("cents"),
    )
    users = materialize(users, "users")
    buyers = users.filter(F.col("n_purchases") > 0)
    metrics = {
        "recency_score": F.unix_date("last_purchase"),
        "frequency_score": F.col("n_purchases"),
        "revenue_score": F.col("cents"),
    }
    return buyers.select(
        "user_id",
        F.date_diff(users.agg(F.max("last_day")).scalar(), "last_purchase").alias(
            "recency_days"
        ),
        "n_purchases",
        (F.col("cents") / 100).alias("revenue"),
        *_rank_scores(buyers, metrics, n_buckets),
    )


def _rank_scores(
    rows: DataFrame, metrics: dict[str, Column], n_buckets: int
) -> list[Column]:
    """Build exact rank scores by comparing metrics to each bucket's minimum, avoiding a join."""
    wide = rows.select(
        *(metric.cast("double").alias(name) for name, metric in metrics.items())
    )
    histogram = (
        wide.unpivot([], list(metrics), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    ranked = scan_groups(
        histogram, ["name"], ["merit"], {"up_to": running_sum("count")}
    )
    n_lower = F.col("up_to") - F.col("count")
    bucket = 1 + F.call_function("div", n_buckets * n_lower, F.lit(rows.count()))
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in sorted(
        ranked.groupBy("name", bucket).agg(F.min("merit")).collect()
    ):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return [score.alias(name) for name, score in scores.items()]
