"""Validate approximate aggregates and models against exact results and held-out data."""

from datetime import datetime, timedelta
from math import ceil, floor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowtide.analytics.products import product_rank
from rowtide.functions.clock import wall_clock
from rowtide.models import recommend
from rowtide.models.anomalies import change_anomalies
from rowtide.models.cart_purchase import predict_purchases
from rowtide.models.forecast import forecast_activity
from rowtide.models.segments import user_segments
from rowtide.plans import analytics, audits, models
from rowtide.plans.shop import ShopData
from rowtide.plans.sql import load_statement
from rowtide.schemas import ACTIVITY
from tests.support import (
    CHANGES,
    DST_GAP_TIME,
    activity,
    make_row_change,
    create_dataframe,
    run_sql,
    values,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def log(folder):
    return pd.read_parquet(f"{folder}/user_activity_log.parquet")


def to_pandas(df):
    return df.toArrow().to_pandas()


def test_approx_product_reach_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT product_id, date_trunc('week', event_time)::DATE AS week_start,
            count(*) AS n_events, count(DISTINCT user_id) AS users
        FROM user_activity_log GROUP BY product_id, ROLLUP (week_start)
    """
    result = to_pandas(analytics.approx_product_reach(spark, folder))
    joined = result.merge(run_sql(folder, exact_sql).to_pandas(), how="outer")
    assert (
        (joined["approx_users"] - joined["users"]).abs() <= 1 + 0.03 * joined["users"]
    ).all()


def test_approx_lag_quantiles_are_within_rank_error(spark, folder):
    lags_sql = f"""
        SELECT topic, appended_at::DATE AS append_date, list(lag_ms ORDER BY lag_ms) AS lags
        FROM ({load_statement("deliveries")}) WHERE op <> 'r' GROUP BY ALL
    """
    result = to_pandas(audits.approx_lag_quantiles(spark, folder))
    for row in result.merge(
        run_sql(folder, lags_sql).to_pandas(), how="outer"
    ).itertuples():
        n = len(row.lags)
        assert row.n_messages == n
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            low = max(1, floor((quantile - 0.001) * n))
            high = min(n, ceil((quantile + 0.001) * n))
            assert row.lags[low - 1] <= estimate <= row.lags[high - 1]


def test_recommendations_outperform_popularity_baseline(spark, folder, log):
    is_train = log["event_time"] < models.RECOMMEND_AT
    seen = log[is_train].groupby("user_id")["product_id"].agg(set)
    held_out = log[~is_train].groupby("user_id")["product_id"].agg(set)
    users_per_product = log[is_train].groupby("product_id")["user_id"].nunique()
    popular = users_per_product.sort_values(ascending=False, kind="stable").index
    result = to_pandas(models.recommend_products(spark, folder)).sort_values(
        ["user_id", "place"]
    )
    assert set(result["user_id"]) == set(seen.index)
    hits = baseline_hits = 0
    for user, recommendations in result.groupby("user_id"):
        assert list(recommendations["place"]) == list(range(1, 11))
        assert recommendations["score"].is_monotonic_decreasing
        assert len(set(recommendations["product_id"]) - seen[user]) == 10
        relevant = held_out.get(user, set())
        hits += not relevant.isdisjoint(recommendations["product_id"])
        baseline_hits += not relevant.isdisjoint(
            popular[~popular.isin(seen[user])][:10]
        )
    assert hits >= 2 * baseline_hits > 0


def test_recommends_all_unseen_products_with_small_tile_sizes(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TILE_PRODUCTS", 2)
    monkeypatch.setattr(recommend, "TILE_USERS", 2)
    seen = [(2**40 + user, item) for user in range(5) for item in range(user + 1)]
    rows = [activity(0, user_id=user, product_id=item) for user, item in seen]
    result_df = recommend.recommend_products(
        create_dataframe(spark, ACTIVITY.schema, rows)
    )
    unseen = [(2**40 + user, item) for user in range(5) for item in range(user + 1, 5)]
    assert values(result_df, "user_id", "product_id") == unseen


def test_purchase_model_meets_auc_and_calibration_thresholds(spark, folder):
    result = to_pandas(models.cart_purchase_model(spark, folder))
    carts = run_sql(folder, load_statement("cart_outcomes")).to_pandas()
    held_out = carts[
        carts["event_time"].between(models.PREDICT_FROM, models.PREDICT_UNTIL, "left")
    ]
    assert sorted(zip(result["id"], result["bought"])) == sorted(
        zip(held_out["id"], held_out["bought"])
    )
    labels = result["bought"]
    ranks = result["probability"].rank()
    roc_auc = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert roc_auc >= 0.64
    assert abs(result["probability"].mean() - labels.mean()) <= 0.04


def test_purchase_probability_ignores_same_second_and_future_events(spark, data_root):
    activity_df = ShopData(spark, str(data_root / "sf0.01")).activity()
    period = (models.PREDICT_FROM, models.PREDICT_UNTIL)
    predictions_df = predict_purchases(activity_df, *period)
    cart = activity_df.join(predictions_df, "id").orderBy("event_time").first()
    cart_df = activity_df.where(F.col("id") == cart.id)
    modified_df = activity_df.where(
        F.col("event_time") < wall_clock(cart.event_time)
    ).unionByName(cart_df)
    for index, event_type in enumerate(["view", "purchase"]):
        columns = {"id": F.lit(-index), "event_type": F.lit(event_type)}
        modified_df = modified_df.unionByName(cart_df.withColumns(columns))
    (probability,) = values(predict_purchases(modified_df, *period), "probability")
    assert probability == pytest.approx(cart.probability, abs=1e-9)


def test_purchase_probability_defaults_to_half_with_single_training_class(spark):
    times = [DST_GAP_TIME - timedelta(days=5), DST_GAP_TIME]
    carts = [
        activity(n, event_type="add_to_cart", event_time=time)
        for n, time in enumerate(times)
    ]
    result_df = predict_purchases(
        create_dataframe(spark, ACTIVITY.schema, carts), DST_GAP_TIME, datetime.max
    )
    assert values(result_df) == [(1, False, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_ordered_by_activity(spark, data_root, scale):
    result = to_pandas(models.user_segments(spark, str(data_root / scale)))
    features = np.log1p(result[["n_views", "n_carts", "n_purchases"]])
    centroids = features.groupby(result["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.sum(axis=1).is_monotonic_increasing
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result["segment"]).mean() >= 0.95
    inertia = squared_distances[np.arange(len(result)), result["segment"]].sum()
    assert inertia <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()


def test_small_input_yields_one_segment_per_distinct_feature_vector(spark):
    rows = [activity(n, user_id=user) for n, user in enumerate([1, 2, 3, 3])]
    result_df = user_segments(create_dataframe(spark, ACTIVITY.schema, rows))
    assert values(result_df, "user_id", "segment") == [(1, 0), (2, 0), (3, 1)]


def test_forecast_outperforms_mean_baseline_without_data_leakage(spark, folder, log):
    start = models.FORECAST_FROM
    keys = ["event_type", "hour_start"]
    result = (
        to_pandas(models.forecast_activity(spark, folder)).set_index(keys).sort_index()
    )
    counts = log.groupby(["event_type", log["event_time"].dt.floor("h")]).size()
    assert len(result) == 504
    assert list(result["actual"]) == list(counts.reindex(result.index, fill_value=0))
    history = log[log["event_time"].between(start - timedelta(days=84), start, "left")]
    means = (history["event_type"].value_counts() / (84 * 24)).reindex(
        result.index, level=0
    )
    forecast_error = (result["forecast"] - result["actual"]).abs().sum()
    baseline_error = (means - result["actual"]).abs().sum()
    assert forecast_error <= 0.75 * baseline_error
    train_df = (
        ShopData(spark, folder)
        .activity()
        .where(F.col("event_time") < wall_clock(start))
    )
    train_only_result = (
        to_pandas(forecast_activity(train_df, start)).set_index(keys).sort_index()
    )
    assert list(train_only_result["forecast"]) == list(result["forecast"])


def test_flags_mass_delete_and_outage_but_not_low_overnight_traffic(spark):
    poisson = np.random.default_rng(0).poisson
    hours = [datetime(2024, 3, 4) + timedelta(hours=n) for n in range(21 * 24)]
    mass_delete_hour = hours[100]
    outage_hour = hours[300]
    changes = []
    for pos, hour in enumerate(hours):
        n_inserts = 0 if hour == outage_hour else poisson(30 if hour.hour > 6 else 1)
        for op, count in (
            ("c", n_inserts),
            ("d", 60 if hour == mass_delete_hour else poisson(1)),
        ):
            changes += [
                make_row_change(row_id, op, pos, changed_at=hour)
                for row_id in range(count)
            ]
    changes += [make_row_change(0, "d", -1, changed_at=hours[50])] * 99
    anomalies_df = change_anomalies(create_dataframe(spark, CHANGES, changes)).where(
        "is_anomaly"
    )
    actual = values(anomalies_df, "op", "hour_start", F.signum("score"))
    assert actual == [("c", outage_hour, -1), ("d", mass_delete_hour, 1)]


def test_flags_every_hour_of_long_and_permanent_outages(spark):
    hours = [datetime(2024, 3, 4) + timedelta(hours=n) for n in range(28 * 24)]
    outages = {
        "six days": range(200, 344),
        "a week": range(168, 336),
        "stopped": range(300, 672),
    }
    poisson = np.random.default_rng(0).poisson
    changes = [
        make_row_change(row_id, "u", pos, changed_at=hour, table_name=table)
        for table, outage in outages.items()
        for pos, hour in enumerate(hours)
        for row_id in range(0 if pos in outage else 1 + poisson(5))
    ]
    anomalies_df = change_anomalies(create_dataframe(spark, CHANGES, changes)).where(
        "is_anomaly"
    )
    expected = [
        (table, hours[pos]) for table, outage in outages.items() for pos in outage
    ]
    assert values(anomalies_df, "table_name", "hour_start") == sorted(expected)


def test_flags_gap_before_far_future_timestamp_as_single_interval(spark):
    changes = [
        make_row_change(1, "c", year, changed_at=datetime(year, 1, 1))
        for year in (2024, 9024)
    ]
    result_df = change_anomalies(create_dataframe(spark, CHANGES, changes)).where(
        "op = 'c'"
    )
    gap_hours = (changes[1]["changed_at"] - changes[0]["changed_at"]).days * 24 - 1
    assert values(result_df, "n_hours", "is_anomaly") == [
        (1, False),
        (1, False),
        (gap_hours, True),
    ]


def test_models_handle_empty_input(spark):
    empty_df = create_dataframe(spark, ACTIVITY.schema, [])
    for model in (recommend.recommend_products, user_segments, product_rank):
        assert model(empty_df).isEmpty()
    assert predict_purchases(empty_df, DST_GAP_TIME, datetime.max).isEmpty()
    assert change_anomalies(create_dataframe(spark, CHANGES, [])).isEmpty()
    assert (
        values(forecast_activity(empty_df, datetime(2024, 1, 1)), "forecast")
        == [0.0] * 504
    )
