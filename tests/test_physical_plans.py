"""Check job scan and shuffle counts with hot-key splitting enabled and auto-broadcast disabled."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rowtide.analytics.products import price_history
from rowtide.analytics.users import user_sessions
from rowtide.jobs import capture, daily_totals, repair
from rowtide.schemas import ACTIVITY, MESSAGES, replica_schema
from rowtide.sources.topics import KafkaTopics
from tests.support import (
    CHANGES,
    activity,
    make_row_change,
    make_envelope,
    get_max_partition_fraction,
    message,
    get_physical_plan,
    write_parquet_file,
    values,
)

# Placeholder address; the tests never connect to it.
BROKER = "broker.example:9092"


@pytest.fixture
def written(spark, monkeypatch, uncoalesced):
    """Capture the physical plan of each DataFrame written to Parquet."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def sent(monkeypatch):
    """Capture DataFrames instead of writing them to Kafka."""
    captured_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, **_: captured_dfs.append(writer._df)
    )
    return captured_dfs


def get_pushed_filters(plans, path):
    """Return the filters pushed down to each Parquet scan of the given path."""
    return re.findall(
        rf"{re.escape(path)}\].*PushedFilters: \[(.*?)\], Read", "\n".join(plans)
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("report", "key"), [(user_sessions, "user_id"), (price_history, "product_id")]
)
def test_hot_key_split_scans_table_twice_with_pushed_filters(
    spark, at, written, report, key
):
    rows = [activity(n, **{key: 1 if n % 2 else n}) for n in range(200)]
    final_plan = get_physical_plan(
        report(spark.read.parquet(write_parquet_file(at("log"), ACTIVITY.schema, rows)))
    )
    hot_key_filters, other_key_filters = get_pushed_filters(
        [*written, final_plan], at("log")
    )
    assert (
        f"EqualTo({key},1)" in hot_key_filters
        and f"Not(EqualTo({key},1))" in other_key_filters
    )


def test_republish_shuffles_row_images_only_for_lost_changes(spark, at, written):
    log_path = write_parquet_file(
        at("log"), CHANGES, [make_row_change(n, "c", n) for n in (1, 2, 2, 3)]
    )
    archive_path = write_parquet_file(
        at("archive"), MESSAGES, [message(n, make_envelope(n, pos=n)) for n in (1, 3)]
    )
    assert values(
        repair.republish_lost_changes(spark, log_path, archive_path, at("topics")), "id"
    ) == [2]
    (image_scan_plan,) = (
        plan for plan in written if re.search(r"before_row.*/log\]", plan)
    )
    assert "hashpartitioning" not in image_scan_plan.partition("LeftSemi")[2] != ""


def test_refresh_rescans_only_affected_time_range(spark, at, written):
    rows = [
        make_row_change(n, "c", 1, **activity(n, event_time=datetime(2024, 1, n)))
        for n in (1, 5, 9)
    ]
    replica_path = write_parquet_file(at("replica"), replica_schema(ACTIVITY), rows)
    daily_totals.build_daily_totals(spark, replica_path, at("totals"))
    written.clear()
    log_path = write_parquet_file(at("log"), CHANGES, [make_row_change(5, "d", 2)])
    daily_totals.refresh_daily_totals(spark, replica_path, log_path, at("totals"))
    _, rescan_filters = get_pushed_filters(written, replica_path)
    assert "GreaterThanOrEqual(event_time,2024-01-05T00:00)" in rescan_filters


def test_snapshot_publishes_to_kafka_without_shuffle(spark, at, sent):
    for row_id in range(spark.sparkContext.defaultParallelism):
        write_parquet_file(at("log"), ACTIVITY.schema, [activity(row_id)])
    capture.publish_snapshot(
        spark, at("log"), KafkaTopics(BROKER, keep_order=True), at("offsets")
    )
    assert sent[0].columns == [
        "topic",
        "key",
        "value",
    ] and "Exchange" not in get_physical_plan(sent[0])


def test_hot_key_is_split_across_partitions_unless_keep_order_is_set(
    spark, at, sent, uncoalesced, as_if_huge
):
    log_path = write_parquet_file(
        at("log"), CHANGES, [make_row_change(1, "u", 400 - n) for n in range(400)]
    )
    for target in (KafkaTopics(BROKER), KafkaTopics(BROKER, keep_order=True)):
        capture.publish_changes(spark, log_path, target)
    split_df, ordered_df = sent
    assert (
        get_max_partition_fraction(split_df) < 0.3
        and get_max_partition_fraction(ordered_df) == 1
    )
    positions_df = ordered_df.select(
        F.get_json_object("value", "$.payload.source.pos").cast("int")
    )
    assert [pos for (pos,) in positions_df.collect()] == list(range(1, 401))
    assert (
        "to_json" not in get_physical_plan(ordered_df).lower().partition("exchange")[2]
    )


@pytest.mark.parametrize("hot_key", [False, True])
def test_publish_partition_size_stays_bounded_as_log_grows(
    spark, at, sent, as_if_huge, hot_key
):
    for count in (1000, 4000):
        rows = [
            make_row_change(0 if hot_key and n % 2 else n, "u", n) for n in range(count)
        ]
        log_path = write_parquet_file(at(f"log-{count}"), CHANGES, rows)
        capture.publish_changes(spark, log_path, KafkaTopics(BROKER))
        partition_sizes = values(
            sent.pop().groupBy(F.spark_partition_id()).count(), "count"
        )
        assert sum(partition_sizes) == count and max(partition_sizes) <= 250


def test_unskewed_keys_are_deduplicated_and_sorted_in_one_shuffle(spark, at, sent):
    template_df = spark.read.parquet(
        write_parquet_file(at("one"), CHANGES, [make_row_change(0, "c", 4)])
    ).drop("id")
    ids_df = spark.range(300_000).withColumn("id", F.col("id") % 150_000)
    ids_df.crossJoin(template_df).write.parquet(at("log"))
    capture.publish_changes(spark, at("log"), KafkaTopics(BROKER))
    assert (
        get_physical_plan(sent[0]).count("Exchange") == 1 and sent[0].count() == 150_000
    )
