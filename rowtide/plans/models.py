"""Plans that train models. Predictive plans hold out the most recent activity for evaluation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.clock import wall_clock
from rowtide.models import anomalies, cart_purchase, forecast, recommend, segments
from rowtide.plans.shop import ShopData

RECOMMEND_AT = datetime(2024, 4, 15)
PREDICT_FROM = datetime(2024, 4, 8)
PREDICT_UNTIL = datetime(2024, 4, 28)
FORECAST_FROM = datetime(2024, 4, 22)


def recommend_products(
    spark: SparkSession, data_dir: str, at: datetime = RECOMMEND_AT
) -> DataFrame:
    """Recommend ten new products per user, training on activity before ``at``."""
    train_df = (
        ShopData(spark, data_dir)
        .activity()
        .filter(F.col("event_time") < wall_clock(at))
    )
    return recommend.recommend_products(train_df)


def cart_purchase_model(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PREDICT_FROM,
    end: datetime = PREDICT_UNTIL,
) -> DataFrame:
    """Predict purchase probability for a period's add-to-cart events, with actual outcomes."""
    return cart_purchase.predict_purchases(
        ShopData(spark, data_dir).activity(), start, end
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by view, add-to-cart and purchase activity."""
    return segments.user_segments(ShopData(spark, data_dir).activity())


def forecast_activity(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual hourly views, carts and purchases for the week from ``start``."""
    return forecast.forecast_activity(ShopData(spark, data_dir).activity(), start)


def change_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged table's hourly write count with its baseline and flag anomalies."""
    return anomalies.change_anomalies(ShopData(spark, data_dir).read("row_changes"))
