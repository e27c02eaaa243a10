"""Product reports: best sellers, price history, reach, co-purchases and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.analytics.users import SESSION_GAP
from rowtide.functions.clock import seconds, week_start
from rowtide.functions.events import event_date, is_event_type
from rowtide.functions.money import total_price
from rowtide.operators.graph import page_rank
from rowtide.operators.ordered import (
    lead_scan,
    lag_scan,
    running_count,
    scan_groups,
    top_n_per_group,
)
from rowtide.operators.skew import lookup_join, tiled_join
from rowtide.schemas import PURCHASE, VIEW
from rowtide.scratch import materialize

# A sketch has 2^14 registers: at most 16 KiB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def top_products_daily(rows: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by revenue per date, using the name on their latest purchase."""
    sales = (
        rows.filter(is_event_type(PURCHASE))
        .groupBy("product_id", event_date())
        .agg(
            F.max_by("product_name", F.struct("event_time", "id")).alias(
                "product_name"
            ),
            F.count("*").alias("n_purchases"),
            total_price(F.col("product_price")).alias("revenue"),
        )
    )
    top_products = top_n_per_group(
        sales, ["event_date"], [F.desc("revenue"), "product_id"], top_n
    )
    return top_products.select("event_date", "place", *sales.drop("event_date").columns)


def price_history(rows: DataFrame) -> DataFrame:
    """Build each product's price history (SCD Type 2) from the denormalized prices on its events."""
    price_changed = ~F.col("product_price").eqNullSafe(F.col("previous_price"))
    with_period_no = scan_groups(
        rows,
        ["product_id"],
        ["event_time", "id"],
        {
            "previous_price": lag_scan("product_price"),
            "next_time": lead_scan("event_time"),
        },
        {"period_no": running_count(price_changed)},
    )
    is_closed = F.count("next_time") == F.count("*")
    return with_period_no.groupBy("product_id", "period_no").agg(
        F.max("product_price").alias("product_price"),
        F.min("event_time").alias("valid_from"),
        F.when(is_closed, F.max("next_time")).alias("valid_to"),
        F.count("*").alias("n_events"),
    )


def daily_reach_sketches(rows: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of ``users`` per product and date."""
    return rows.groupBy("product_id", event_date()).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
    )


def product_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per product, both weekly and overall (null ``week_start``)."""
    weekly = sketches.withColumn("week_start", week_start(F.col("event_date")))
    grouping_sets = [["product_id", "week_start"], ["product_id"]]
    return weekly.groupingSets(grouping_sets, "product_id", "week_start").agg(
        F.sum("n_events").alias("n_events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def copurchase_pairs(rows: DataFrame) -> DataFrame:
    """Count product pairs that co-occur in a basket (one user's purchases on one date).

    ``lift`` is the ratio of a pair's observed frequency to that expected under independence. Large
    baskets are split across tasks, and each task partially aggregates its pairs, so only counts
    per product pair are shuffled.
    """
    basket_key = ["user_id", "event_date"]
    items = (
        rows.filter(is_event_type(PURCHASE))
        .select("user_id", event_date(), "product_id")
        .distinct()
    )
    items = materialize(items, "baskets")
    left, right = (
        items.withColumnRenamed("product_id", name)
        for name in ("product_a", "product_b")
    )
    pairs = (
        tiled_join(left, right, basket_key)
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("n_together"))
    )
    product_counts = items.groupBy("product_id").count()
    pairs = lookup_join(
        pairs, product_counts.toDF("product_a", "n_a"), ["product_a"], "inner"
    )
    pairs = lookup_join(
        pairs, product_counts.toDF("product_b", "n_b"), ["product_b"], "inner"
    )
    n_baskets = items.agg(F.count_distinct(*basket_key)).scalar()
    n_together = F.col("n_together").cast("double")
    n_a = F.col("n_a").cast("double")
    lift = n_together * n_baskets / (n_a * F.col("n_b"))
    return pairs.select(
        "product_a", "product_b", "n_together", "n_a", "n_b", lift.alias("lift")
    )


def product_rank(rows: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute the PageRank of each viewed product in the view transition graph.

    A transition is two consecutive views of different products by one user within ``gap`` seconds.
    """
    views = rows.filter(is_event_type(VIEW))
    scanned = scan_groups(
        views,
        ["user_id"],
        ["event_time", "id"],
        {"came_from": lag_scan("product_id"), "previous_time": lag_scan("event_time")},
    )
    within_gap = F.col("event_time") - F.col("previous_time") <= seconds(gap)
    # Keep views with no incoming transition under a null source so their products are still nodes.
    source = F.when(
        within_gap & (F.col("came_from") != F.col("product_id")), F.col("came_from")
    )
    edges = scanned.groupBy(source.alias("source"), F.col("product_id").alias("target"))
    edges = materialize(edges.agg(F.count("*").alias("weight")), "browsing-steps")
    is_transition = F.col("source").isNotNull()
    nodes = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum(F.when(is_transition, F.col("weight")).otherwise(0)).alias("in_weight")
    )
    scores = page_rank(nodes, edges.filter(is_transition))
    return nodes.join(scores, "node").withColumnRenamed("node", "product_id")
