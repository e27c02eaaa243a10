"""Column expressions for activity events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.schemas import ADD_TO_CART, PURCHASE, VIEW


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def event_date() -> Column:
    """Return the date of ``event_time``."""
    return F.col("event_time").cast("date").alias("event_date")


def purchase_price() -> Column:
    """Return the price for purchase events and null for all others."""
    return F.when(is_event_type(PURCHASE), F.col("product_price"))


def type_counts() -> list[Column]:
    """Return the ``n_views``, ``n_carts`` and ``n_purchases`` aggregate expressions."""
    names = {VIEW: "n_views", ADD_TO_CART: "n_carts", PURCHASE: "n_purchases"}
    return [
        F.count_if(is_event_type(event_type)).alias(name)
        for event_type, name in names.items()
    ]
