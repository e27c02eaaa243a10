"""Test that skew handling spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators import ordered, skew
from tests.support import assert_same_rows, get_max_partition_fraction, values


@pytest.fixture
def rows(spark):
    """Return skewed rows (half with key 0, a sixth with a null key) with long runs of null values."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 3 != 0, row_id % 50)
    value = F.when((row_id % 200 > 120) & (row_id % 7 != 0), F.hash(row_id) % 100)
    return spark.range(600, numPartitions=3).select(
        "id", key.alias("key"), value.alias("value")
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("split", [False, True])
def test_scans_match_native_window_functions(request, rows, keys, split):
    if split:
        request.getfixturevalue("as_if_huge")
    window = Window.partitionBy(*keys).orderBy(-F.col("id"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    scan_cases = {
        "previous": (ordered.lag_scan("value"), F.lag("value").over(window)),
        "following": (ordered.lead_scan("value"), F.lead("value").over(window)),
        "sum": (ordered.running_sum("value"), F.sum("value").over(window)),
        "number": (ordered.running_count(), F.row_number().over(window)),
        "max": (ordered.running_max("value"), F.max("value").over(window)),
        "min": (ordered.running_min("value"), F.min("value").over(window)),
        "earlier": (
            ordered.preceding_max("value"),
            F.max("value").over(preceding_window),
        ),
    }
    is_increase = F.col("value") > F.col("previous")
    scans = {name: scan for name, (scan, _) in scan_cases.items()}
    actual_df = ordered.scan_groups(
        rows, keys, [-F.col("id")], scans, {"rises": ordered.running_count(is_increase)}
    )
    expected_df = rows.withColumns(
        {name: window_expr for name, (_, window_expr) in scan_cases.items()}
    )
    expected_df = expected_df.withColumn("rises", F.count_if(is_increase).over(window))
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_biased_sample_does_not_affect_scan_result(rows, as_if_huge):
    biased_sample_df = rows.filter(F.col("id") < 100).withColumn("id", F.col("id") * 3)
    scans = {"number": ordered.running_count()}
    numbered_df = ordered.scan_groups(rows, [], ["id"], scans, like=biased_sample_df)
    assert values(numbered_df, "id", "number") == [(n, n + 1) for n in range(600)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_distinct_scan_deduplicates_rows(rows, keys, as_if_huge):
    scans = {"number": ordered.running_count()}
    actual_df = ordered.scan_groups(
        rows.union(rows), keys, ["id"], scans, distinct=True
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("id"))
    assert_same_rows(
        actual_df.toArrow(), rows.withColumn("number", row_number).toArrow()
    )


def test_hot_key_is_split_across_partitions_at_default_limits(spark, uncoalesced):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(1_500_000).withColumn("key", key)
    scanned_df = ordered.scan_groups(
        skewed_df, ["key"], ["id"], {"number": ordered.running_count()}
    )
    assert get_max_partition_fraction(scanned_df) < 0.25
    lookup_df = spark.range(1000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    assert (
        get_max_partition_fraction(skew.salted_join(skewed_df, lookup_df, ["key"]))
        < 0.1
    )


def test_tiled_join_spreads_hot_key_matches_across_partitions(
    spark, uncoalesced, as_if_huge
):
    left_df = spark.range(40).withColumn("key", F.lit(0))
    joined_df = skew.tiled_join(
        left_df, left_df.withColumnRenamed("id", "other"), ["key"]
    )
    assert get_max_partition_fraction(joined_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, rows, as_if_huge, how):
    lookup_df = spark.range(20).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    actual_df = skew.lookup_join(rows, lookup_df, ["key"], how)
    assert_same_rows(actual_df.toArrow(), rows.join(lookup_df, "key", how).toArrow())


def test_tiled_join_matches_native_join(rows, as_if_huge):
    left_df = rows.filter(F.col("id") < 80)
    right_df = left_df.select("key", (F.col("id") % 9).alias("other"))
    actual_df = skew.tiled_join(left_df, right_df, ["key"])
    assert_same_rows(actual_df.toArrow(), left_df.join(right_df, "key").toArrow())


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    small_df = spark.range(100)
    assert skew.fits_broadcast(small_df)
    large_text = F.repeat(F.col("id").cast("string"), 1_000_000)
    assert not skew.fits_broadcast(small_df.withColumn("text", large_text))
    assert not skew.fits_broadcast(small_df.withColumn("nested", F.array(large_text)))
