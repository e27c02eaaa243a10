"""Shop-wide summary metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.clock import week_start
from rowtide.functions.events import event_date, purchase_price, type_counts
from rowtide.functions.money import total_cents, total_price


def event_summary(rows: DataFrame) -> DataFrame:
    """Compute the event count, distinct users and total price per event type."""
    return rows.groupBy("event_type").agg(
        F.count("*").alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        total_price(F.col("product_price")).alias("total_price"),
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    """Compute the event count and total price per date and event type."""
    return rows.groupBy(event_date(), "event_type").agg(
        F.count("*").alias("n_events"),
        total_price(F.col("product_price")).alias("total_price"),
    )


def daily_activity(rows: DataFrame) -> DataFrame:
    """Compute event counts by type, revenue, and daily and 7-day active users per active date.

    ``n_users_7d`` covers the date and the six days before it. Each user-day is carried forward
    only until the user's next active day, so a plain count equals a distinct count.
    """
    user_days = rows.groupBy("user_id", event_date()).agg(
        F.count("*").alias("n_events"),
        *type_counts(),
        total_cents(purchase_price()).alias("cents"),
    )
    # Each window partition has at most one row per calendar day, regardless of event volume.
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    with_coverage = user_days.withColumn(
        "days", F.least(F.date_diff(next_active_date, "event_date"), F.lit(7))
    )
    exploded = with_coverage.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )

    is_same_day = F.col("later") == 0
    sums = {
        name: F.sum(F.when(is_same_day, F.col(name)))
        for name in ("n_events", "n_views", "n_carts", "n_purchases", "cents")
    }
    daily_metrics = exploded.groupBy(
        F.date_add("event_date", F.col("later")).alias("event_date")
    ).agg(
        sums["n_events"].alias("n_events"),
        F.count_if(is_same_day).alias("n_users"),
        F.count("*").alias("n_users_7d"),
        *(sums[name].alias(name) for name in ("n_views", "n_carts", "n_purchases")),
        (sums["cents"] / 100).alias("revenue"),
    )
    return daily_metrics.filter(F.col("n_users") > 0)


def cohort_retention(rows: DataFrame) -> DataFrame:
    """Compute weekly retention rates, with users assigned to cohorts by first active week."""
    user_weeks = rows.select(
        "user_id", week_start(F.col("event_time")).alias("week")
    ).distinct()
    # In both windows, each partition has at most one row per calendar week.
    user_window = Window.partitionBy("user_id")
    cohort_window = Window.partitionBy("cohort_week")
    cohorts = user_weeks.withColumn("cohort_week", F.min("week").over(user_window))
    weeks_later = (
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    active_counts = cohorts.groupBy("cohort_week", weeks_later).agg(
        F.count("*").alias("n_active")
    )
    with_size = active_counts.withColumn(
        "cohort_size", F.max("n_active").over(cohort_window)
    )
    return with_size.withColumn("retention", F.col("n_active") / F.col("cohort_size"))
