"""Streaming jobs that track open carts and cart-to-purchase conversions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.functions.clock import HOUR, epoch_seconds, seconds
from rowtide.functions.events import event_date, is_event_type
from rowtide.operators.skew import salted_join, tiled_join
from rowtide.schemas import ADD_TO_CART, PURCHASE
from rowtide.scratch import cached
from rowtide.sources.keyed import KeyedTable
from rowtide.sources.stored import BatchId, StoredTable
from rowtide.streaming.batches import start_batches
from rowtide.streaming.traffic import stream_actions

_ITEM_KEY = ("user_id", "product_id")
_CONVERSIONS_SCHEMA = "cart_no bigint, purchase_no bigint, user_id bigint, product_id bigint, seconds_to_buy bigint"


def _cart_actions(spark: SparkSession, inbox: str) -> DataFrame:
    return (
        stream_actions(spark, inbox)
        .filter(is_event_type(ADD_TO_CART, PURCHASE))
        .dropna(subset=_ITEM_KEY)
    )


def match_conversions(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    target: str,
    within: int = HOUR,
    available_now: bool = False,
) -> StreamingQuery:
    """Join add-to-cart events to purchases of the same item up to ``within`` seconds later.

    Each pair is appended exactly once. Either event may arrive first, and arbitrarily late. A
    stream-stream join would need to keep all actions in executor state, so they are stored in a
    date-partitioned table instead, and each batch reads only the partitions it can match.
    """
    actions = _cart_actions(spark, inbox).select("*", event_date())
    seen = StoredTable(spark, f"{target}/_seen", ["event_date"]).create(actions.schema)
    conversions = StoredTable(spark, target).create(
        StructType.fromDDL(_CONVERSIONS_SCHEMA)
    )

    def match_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        # Commit conversions before actions, so a replayed batch never joins to its own stored rows.
        if not conversions.has_batch(batch_id):
            event_time = F.col("event_time")
            interval = seconds(within)
            dates = F.sequence(
                (event_time - interval).cast("date"),
                (event_time + interval).cast("date"),
            )
            stored = seen.read(
                seen.partitions_of(
                    batch_df.select(F.explode(dates).alias("event_date"))
                )
            )
            prior_actions = salted_join(
                stored, batch_df.select(*_ITEM_KEY).distinct(), _ITEM_KEY, "left_semi"
            )
            flagged_prior = prior_actions.withColumn("new", F.lit(False))
            with cached(
                flagged_prior.unionByName(batch_df.withColumn("new", F.lit(True)))
            ) as candidates:
                conversions.append(_new_conversions(candidates, within), batch_id)
        seen.append(batch_df, batch_id)

    return start_batches(actions, match_batch, checkpoint, available_now)


def _new_conversions(actions: DataFrame, within: int) -> DataFrame:
    """Return conversions with at least one new action, using an equi-join on time buckets."""
    event_seconds = epoch_seconds(F.col("event_time"))
    time_bucket = F.floor(event_seconds / max(within, 1))
    carts = actions.filter(is_event_type(ADD_TO_CART)).select(
        *_ITEM_KEY,
        time_bucket.alias("cart_period"),
        F.col("new").alias("new_cart"),
        F.col("action_no").alias("cart_no"),
        event_seconds.alias("added"),
    )
    eligible_cart_flags = F.when(F.col("new"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    purchases = (
        actions.filter(is_event_type(PURCHASE))
        .withColumn("cart_period", F.explode(F.array(time_bucket - 1, time_bucket)))
        .withColumn("new_cart", F.explode(eligible_cart_flags))
        .withColumns({"purchase_no": F.col("action_no"), "bought": event_seconds})
        .select(*_ITEM_KEY, "cart_period", "new_cart", "purchase_no", "bought")
    )
    delay = F.col("bought") - F.col("added")
    pairs = tiled_join(carts, purchases, [*_ITEM_KEY, "cart_period", "new_cart"])
    return pairs.filter(delay.between(0, within)).select(
        "cart_no", "purchase_no", *_ITEM_KEY, delay.alias("seconds_to_buy")
    )


def track_open_carts(
    spark: SparkSession,
    inbox: str,
    checkpoint: str,
    target: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain each user's cart of products added and not purchased since. Empty carts are deleted.

    State holds the latest add-to-cart and purchase times per user and product, so a product appears
    in a cart once regardless of how many times it was added.
    """

    def latest_event_time(event_type: str) -> Column:
        return F.max(F.when(is_event_type(event_type), F.col("event_time")))

    items = (
        _cart_actions(spark, inbox)
        .groupBy(*_ITEM_KEY)
        .agg(
            latest_event_time(ADD_TO_CART).alias("added_at"),
            latest_event_time(PURCHASE).alias("bought_at"),
        )
    )
    carts = KeyedTable(spark, target, _aggregate_carts(items).schema, ["user_id"])

    def merge_batch(changed: DataFrame, _: BatchId) -> None:
        with cached(changed):
            carts.merge(changed, _update_carts)

    return start_batches(items, merge_batch, checkpoint, available_now, "update")


def _update_carts(carts: DataFrame, changed: DataFrame) -> DataFrame:
    contents = F.inline(F.arrays_zip("product_ids", "added_times")).alias(
        "product_id", "added_at"
    )
    items = carts.select("user_id", contents).unionByName(
        changed, allowMissingColumns=True
    )
    latest_times = (F.max(name).alias(name) for name in ("added_at", "bought_at"))
    return _aggregate_carts(items.groupBy(*_ITEM_KEY).agg(*latest_times))


def _aggregate_carts(items: DataFrame) -> DataFrame:
    added_at = F.col("added_at")
    bought_at = F.col("bought_at")
    open_items = items.filter(
        added_at.isNotNull() & (bought_at.isNull() | (added_at > bought_at))
    )
    contents = F.sort_array(F.collect_list(F.struct("product_id", "added_at")))
    return open_items.groupBy("user_id").agg(
        contents["product_id"].alias("product_ids"),
        F.count("*").cast("int").alias("n_products"),
        F.max(added_at).alias("last_added_at"),
        contents["added_at"].alias("added_times"),
    )
