"""Conversion reports for the view, add-to-cart and purchase funnel.

Each report scans events in time order per user and product. Joining views or cart additions to
purchases instead would be quadratic for a hot key such as the guest account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.clock import DAY, epoch_seconds, seconds
from rowtide.functions.events import is_event_type
from rowtide.operators.ordered import running_max, running_min, running_sum, scan_groups
from rowtide.schemas import ADD_TO_CART, PURCHASE, VIEW

_USER_PRODUCT_KEY = ("user_id", "product_id")


def product_funnel(rows: DataFrame) -> DataFrame:
    """Count the users who viewed each product, then added it to the cart, then bought it.

    Steps in the same second are treated as in order. ``n_other_buyers`` counts buyers who did not
    follow this sequence.
    """
    event_time = F.col("event_time")
    order_by = ["event_time", ~is_event_type(VIEW), "id"]
    scanned = scan_groups(
        rows, _USER_PRODUCT_KEY, order_by, {"viewed": running_max(is_event_type(VIEW))}
    )
    user_funnels = scanned.groupBy(*_USER_PRODUCT_KEY).agg(
        F.max("viewed").alias("viewed"),
        F.min(F.when(is_event_type(ADD_TO_CART) & F.col("viewed"), event_time)).alias(
            "carted_at"
        ),
        F.max(F.when(is_event_type(PURCHASE), event_time)).alias("last_bought_at"),
    )
    n_bought = F.count_if(F.col("last_bought_at") >= F.col("carted_at"))
    return user_funnels.groupBy("product_id").agg(
        F.count_if("viewed").alias("n_viewed"),
        F.count("carted_at").alias("n_carted"),
        n_bought.alias("n_bought"),
        (F.count("last_bought_at") - n_bought).alias("n_other_buyers"),
    )


def cart_outcomes(rows: DataFrame, conversion_window: int = DAY) -> DataFrame:
    """Return cart additions, flagged ``bought`` if purchased within ``conversion_window`` seconds."""
    time_order_desc = [
        -epoch_seconds(F.col("event_time")),
        ~is_event_type(PURCHASE),
        "id",
    ]
    scanned = scan_groups(
        rows.filter(is_event_type(ADD_TO_CART, PURCHASE)),
        _USER_PRODUCT_KEY,
        time_order_desc,
        {
            "next_purchase": running_min(
                F.when(is_event_type(PURCHASE), F.col("event_time"))
            )
        },
    )
    within_window = F.col("next_purchase") - F.col("event_time") <= seconds(
        conversion_window
    )
    bought = F.coalesce(within_window, F.lit(False)).alias("bought")
    return scanned.filter(is_event_type(ADD_TO_CART)).select(*rows.columns, bought)


def abandoned_carts(rows: DataFrame, conversion_window: int = DAY) -> DataFrame:
    """Return unconverted cart additions, excluding those whose conversion window is still open."""
    age = rows.agg(F.max("event_time")).scalar() - F.col("event_time")
    abandoned = cart_outcomes(rows, conversion_window).filter(
        ~F.col("bought") & (age >= seconds(conversion_window))
    )
    return abandoned.select("id", *_USER_PRODUCT_KEY, "product_price", "event_time")


def purchase_attribution(rows: DataFrame, lookback: int = 7 * DAY) -> DataFrame:
    """Attribute each purchase to the user's views of the product in the prior ``lookback`` seconds.

    ``n_views`` is the view count, ``view_id`` is the latest view, and ``seconds_to_buy`` is the
    time from that view to the purchase.
    """

    def make_timeline_entry(offset_seconds: int, view_delta: int) -> Column:
        return F.struct(
            (F.col("second") + offset_seconds).alias("at"),
            F.lit(view_delta).alias("change"),
        )

    # A view adds 1 at its timestamp and subtracts 1 when it expires. Entries in the same second
    # sort as views, purchases, expirations, so the lookback window is inclusive at both ends.
    view_entries = F.array(make_timeline_entry(0, 1), make_timeline_entry(lookback, -1))
    purchase_entries = F.array(make_timeline_entry(0, 0))
    timeline = (
        rows.filter(is_event_type(VIEW, PURCHASE))
        .withColumn("second", epoch_seconds(F.col("event_time")))
        .select(
            "id",
            *_USER_PRODUCT_KEY,
            F.inline(
                F.when(is_event_type(VIEW), view_entries).otherwise(purchase_entries)
            ),
        )
    )
    scanned = scan_groups(
        timeline,
        _USER_PRODUCT_KEY,
        ["at", -F.col("change"), "id"],
        {
            "n_views": running_sum("change"),
            "last_view": running_max(
                F.when(F.col("change") == 1, F.struct("at", "id"))
            ),
        },
    )
    last_view = F.when(F.col("n_views") > 0, F.col("last_view"))
    return scanned.filter(F.col("change") == 0).select(
        "id",
        *_USER_PRODUCT_KEY,
        "n_views",
        last_view["id"].alias("view_id"),
        (F.col("at") - last_view["at"]).alias("seconds_to_buy"),
    )
