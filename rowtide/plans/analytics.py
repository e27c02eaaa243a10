"""Plans for user and product analytics."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.analytics import conversion, identity, products, summaries, users
from rowtide.plans.shop import ShopData
from rowtide.sources.results import replace_result


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, daily and seven-day active users, purchases and revenue by date."""
    return summaries.daily_activity(ShopData(spark, data_dir).activity())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly retention rate of each weekly cohort of new users."""
    return summaries.cohort_retention(ShopData(spark, data_dir).activity())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize activity on gaps of over 30 minutes, with products and revenue per session."""
    return users.user_sessions(ShopData(spark, data_dir).activity())


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 20 events within one minute."""
    return users.burst_users(ShopData(spark, data_dir).activity())


def user_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer."""
    return users.user_value(ShopData(spark, data_dir).activity())


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each stage of the view, cart and purchase funnel per product."""
    return conversion.product_funnel(ShopData(spark, data_dir).activity())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find add-to-cart events not followed by a purchase within one day."""
    return conversion.abandoned_carts(ShopData(spark, data_dir).activity())


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to its last view in the preceding week, with the time to purchase."""
    return conversion.purchase_attribution(ShopData(spark, data_dir).activity())


def top_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each date."""
    return products.top_products_daily(ShopData(spark, data_dir).activity())


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as intervals of constant price."""
    return products.price_history(ShopData(spark, data_dir).activity())


def copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought by the same user on the same day, with each pair's lift."""
    return products.copurchase_pairs(ShopData(spark, data_dir).activity())


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewed product's PageRank from users' browsing paths."""
    return products.product_rank(ShopData(spark, data_dir).activity())


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and overall distinct users per product from persisted daily sketches."""
    data = ShopData(spark, data_dir)
    sketches_df = products.daily_reach_sketches(data.activity())
    return products.product_reach(replace_result(sketches_df, data.output("sketches")))


def id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary key change in the change log with the row's final id."""
    return identity.build_id_lineage(ShopData(spark, data_dir).read("row_changes"))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of user ids linked by reassigned activity."""
    return identity.find_linked_accounts(ShopData(spark, data_dir).activity_changes())
