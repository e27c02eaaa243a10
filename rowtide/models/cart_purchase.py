"""Predict, at add-to-cart time, the probability that the product is purchased within a day."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.analytics.conversion import cart_outcomes
from rowtide.functions.clock import DAY, wall_clock
from rowtide.functions.events import is_event_type
from rowtide.operators.ordered import running_count, scan_groups
from rowtide.schemas import ADD_TO_CART, PURCHASE, VIEW
from rowtide.scratch import materialize


def predict_purchases(rows: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return ``bought`` and its ``probability`` for each add-to-cart event in ``[start, end)``.

    Trains a logistic regression on the events whose outcome was known at ``start``. Features use
    only earlier events, which prevents data leakage. If the training set does not contain both
    classes, every probability is 0.5.
    """
    event_time = F.col("event_time")
    examples = _build_examples(rows)
    train_df = examples.filter(event_time < wall_clock(start - timedelta(seconds=DAY)))
    scoring_df = examples.filter(
        (event_time >= wall_clock(start)) & (event_time < wall_clock(end))
    )
    if train_df.select("bought").distinct().count() < 2:
        return scoring_df.select("id", "bought", F.lit(0.5).alias("probability"))
    model = LogisticRegression(regParam=1e-3).fit(_assemble_features(train_df))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(_assemble_features(scoring_df)).select(
        "id", "bought", probability
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "log_price": F.log1p(F.greatest("product_price", F.lit(0))),
        "was_viewed": F.signum("item_views"),
        "log_views": F.log1p("item_views"),
        # Smooth the conversion rate toward a prior of 0.5 for users with little history.
        "buying_habit": F.log(
            (F.col("user_purchases") + 2) / (F.col("user_carts") + 4)
        ),
    }


def _assemble_features(examples: DataFrame) -> DataFrame:
    features = _feature_columns()
    labelled = examples.withColumns(
        {**features, "label": F.col("bought").cast("double")}
    )
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled
    )


def _build_examples(rows: DataFrame) -> DataFrame:
    carts = materialize(cart_outcomes(rows).drop("event_type", "product_name"), "carts")
    carts = _count_prior_events(
        carts, rows, ["user_id", "product_id"], {"item_views": VIEW}
    )
    user_count_columns = {"user_carts": ADD_TO_CART, "user_purchases": PURCHASE}
    return _count_prior_events(carts, rows, ["user_id"], user_count_columns)


def _count_prior_events(
    carts: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    count_columns: Mapping[str, str],
) -> DataFrame:
    """For each cart event, count strictly earlier events of each type with the same ``keys``."""
    events = rows.filter(is_event_type(*count_columns.values())).select(
        *keys, "event_time", "event_type", "id"
    )
    is_cart = F.col("event_type").isNull()
    with_counts = scan_groups(
        carts.unionByName(events, allowMissingColumns=True),
        keys,
        ["event_time", ~is_cart, "id"],
        {
            name: running_count(is_event_type(event_type))
            for name, event_type in count_columns.items()
        },
    )
    return materialize(with_counts.filter(is_cart).drop("event_type"), "carts")
