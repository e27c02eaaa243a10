"""End-to-end tests for change data capture and replication jobs."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.jobs import capture, daily_totals, repair, replicate
from rowtide.operators.capture import LOG_START, diff_changes, snapshot_changes
from rowtide.operators.replay import apply_changes, exclude_deletes
from rowtide.plans.shop import ShopData
from rowtide.schemas import ACTIVITY, CONNECTOR, MESSAGES, SCHEMA_HISTORY
from rowtide.sources.offsets import saved_position
from rowtide.sources.stored import StoredTable
from tests.support import (
    CHANGES,
    TOPIC,
    activity,
    assert_same_rows,
    make_row_change,
    make_envelope,
    create_dataframe,
    make_row_image,
    message,
    write_parquet_file,
    values,
)


@pytest.fixture
def sample(spark, data_root):
    return ShopData(spark, str(data_root / "sf0.001"))


def test_apply_changes_orders_by_log_position_not_timestamp(spark):
    def make_latest_change(*args):
        return make_row_change(
            *args,
            after_row=make_row_image(product_name="wins"),
            changed_at=datetime.min,
        )

    changes = [
        *(
            make_latest_change(1, "u", 1, 1_000_000),
            make_row_change(1, "u", 9, 999_999),
        ),
        *(make_latest_change(2, "u", 4), make_row_change(2, "r", 4)),
        *(
            make_row_change(3, "d", 5),
            make_row_change(3, "c", 4),
            make_row_change(3, "c", 4),
        ),
        *(make_latest_change(4, "c", 6), make_row_change(4, "d", 5)),
    ]
    result_df = apply_changes(create_dataframe(spark, CHANGES, changes), ACTIVITY)
    assert values(result_df, "id", "product_name") == [
        (1, "wins"),
        (2, "wins"),
        (4, "wins"),
    ]


def test_snapshot_plus_diff_rebuilds_new_version(sample):
    versions = [exclude_deletes(sample.read("activity_replica")), sample.activity()]
    for old_df, new_df in (versions, reversed(versions)):
        changes_df = snapshot_changes(old_df, ACTIVITY).unionByName(
            diff_changes(old_df, new_df, ACTIVITY)
        )
        rebuilt_df = apply_changes(changes_df, ACTIVITY).select(*ACTIVITY.columns)
        assert_same_rows(
            rebuilt_df.toArrow(), new_df.select(*ACTIVITY.columns).toArrow()
        )


def test_replicating_published_log_matches_apply_changes(spark, sample, at):
    for _ in range(2):
        capture.publish_changes(spark, sample.path("row_changes"), at("topics"))
        rebuilt_df = replicate.replicate_topics(
            spark, at("topics"), at("tables"), at("quarantine")
        )
    topic_col = F.concat_ws(".", F.lit("shop"), "db_name", "table_name").alias("topic")
    expected_df = apply_changes(sample.read("row_changes"), ACTIVITY).select(
        topic_col, *ACTIVITY.columns
    )
    assert_same_rows(rebuilt_df.toArrow(), expected_df.toArrow())
    assert spark.read.parquet(at("quarantine")).isEmpty()
    parquet_df = spark.read.parquet(at("tables")).select(*expected_df.columns)
    assert_same_rows(parquet_df.toArrow(), expected_df.toArrow())


def test_snapshot_position_is_saved_only_after_successful_publish(spark, tmp_path, at):
    source_path = write_parquet_file(at("log"), ACTIVITY.schema, [activity(1)])
    (tmp_path / "blocked").write_text("a file where the topics' folder should be")
    with pytest.raises(Exception, match="blocked"):
        capture.publish_snapshot(
            spark, source_path, at("blocked/topics"), at("offsets")
        )
    assert saved_position(spark, at("offsets"), CONNECTOR) is None
    capture.publish_snapshot(spark, source_path, at("topics"), at("offsets"))
    assert saved_position(spark, at("offsets"), CONNECTOR) == LOG_START
    assert (tmp_path / f"topics/topic={TOPIC}").is_dir()


def test_poll_inserts_resumes_after_last_polled_id(spark, at):
    def poll_ids():
        return values(
            capture.poll_inserts(spark, at("log"), at("polled"), after_id=1), "id"
        )

    write_parquet_file(
        at("log"), ACTIVITY.schema, [activity(1), activity(2), activity(5)]
    )
    assert (poll_ids(), poll_ids()) == ([2, 5], [])
    write_parquet_file(at("log"), ACTIVITY.schema, [activity(6)])
    assert poll_ids() == [6]
    assert values(StoredTable(spark, at("polled")).read(), "log_pos") == [2, 5, 6]


def test_merge_into_replica_is_idempotent(spark, sample, at):
    replicate.import_replica(spark, sample.path("activity_replica"), at("replica"))
    first_result, second_result = (
        replicate.merge_into_replica(
            spark, sample.path("row_changes"), at("replica")
        ).toArrow()
        for _ in range(2)
    )
    assert_same_rows(second_result, first_result)


def test_repair_fixes_stale_rows_and_preserves_newer_rows(spark, at):
    stale_changes = [make_row_change(n, "c", n) for n in (1, 2, 3)]
    newer_changes = [make_row_change(4, "c", 20), make_row_change(5, "d", 21)]
    log_path = write_parquet_file(at("log"), CHANGES, stale_changes + newer_changes)
    replicate.merge_into_replica(spark, log_path, at("replica"))
    source_rows = [activity(1), activity(2, user_id=8), activity(5), activity(6)]
    source_path = write_parquet_file(at("source"), ACTIVITY.schema, source_rows)
    snapshot_position = LOG_START._replace(log_pos=10)
    repairs_df = repair.repair_replica(
        spark, source_path, at("replica"), snapshot_position
    )
    assert values(repairs_df, "id", "op") == [(2, "u"), (3, "d"), (6, "c")]
    replayed_df = exclude_deletes(
        replicate.merge_into_replica(spark, log_path, at("replica"))
    )
    assert values(replayed_df, "id", "user_id") == [(1, 7), (2, 8), (4, 7), (6, 7)]


def test_lost_changes_are_republished_only_once(spark, at):
    changes = [
        make_row_change(1, "c", 1),
        make_row_change(1, "d", 2),
        make_row_change(2, "c", 3),
        make_row_change(3, "c", 4),
    ]
    capture.publish_changes(
        spark, write_parquet_file(at("sent"), CHANGES, changes[::2]), at("topics")
    )
    log_path = write_parquet_file(at("log"), CHANGES, changes + changes)
    for expected in ([2], []):
        republished_df = repair.republish_lost_changes(
            spark, log_path, at("topics"), at("topics")
        )
        assert values(republished_df, "log_pos") == expected
    replica_df = replicate.replicate_topics(
        spark, at("topics"), at("tables"), at("quarantine")
    )
    assert values(replica_df, "id") == [2]


def test_compacted_archive_replays_to_same_tables(spark, sample, at):
    archive_path = sample.path("change_messages")
    compacted_df = replicate.compact_archive(
        spark, archive_path, at("compacted"), at("invalid")
    )
    assert compacted_df.count() < sample.messages().count()
    full_replay_df = replicate.replicate_topics(
        spark, archive_path, at("a"), at("invalid-a")
    )
    compacted_replay_df = replicate.replicate_topics(
        spark, at("compacted"), at("b"), at("invalid-b")
    )
    assert_same_rows(compacted_replay_df.toArrow(), full_replay_df.toArrow())
    dead_letters = replicate.fill_dead_letters(
        spark, archive_path, at("dead-letters")
    ).toArrow()
    for quarantine_dir in ("invalid", "invalid-a"):
        assert_same_rows(spark.read.parquet(at(quarantine_dir)).toArrow(), dead_letters)


def test_columns_are_discovered_from_schema_history(spark, at):
    def make_schema_version(version, pos, **column_types):
        columns = [
            {"name": name, "type": source_type}
            for name, source_type in column_types.items()
        ]
        definition = {
            "schema_version": version,
            "schema_json": json.dumps({"columns": columns}),
        }
        return {**make_row_change(0, "c", pos), **definition}

    versions = [
        make_schema_version(1, 10, stars="int(11)", note="text"),
        make_schema_version(2, 20, note="text"),
    ]
    envelopes = [
        make_envelope(pos, pos=pos, stars=5, note="hi", stray=1) for pos in (9, 10, 20)
    ]
    topics_path = write_parquet_file(
        at("topics"), MESSAGES, map(message, range(3), envelopes)
    )
    history_path = write_parquet_file(at("history"), SCHEMA_HISTORY, versions)
    replica_df = replicate.replicate_all_versions(
        spark, topics_path, history_path, at("table")
    )
    assert replica_df.columns == [*ACTIVITY.columns, "note", "stars", "schema_version"]
    actual = values(replica_df, "id", "note", "stars", "schema_version")
    assert actual == [(9, None, None, None), (10, "hi", 5, 1), (20, "hi", None, 2)]


def test_added_columns_preserve_values_regardless_of_name_or_type(spark, at):
    added_columns = {
        "discount": ("decimal(10,2)", 12.5, "discount", Decimal("12.50")),
        "yr": ("YEAR", 2024, "yr", 2024),
        "seq": ("int", 3, "seq_", 3),
        "utm-source": ("varchar(20)", "mail", "utm_source", "mail"),
        "User_ID": ("bigint unsigned", 2**64 - 1, "User_ID_", 2**64 - 1),
        "2.extras": ("json", {"a": [1, None]}, "column_2_extras", '{"a":[1,null]}'),
        "opens": ("time", 28800000, "opens", "28800000"),
    }
    columns = [
        {"name": name, "type": source_type}
        for name, (source_type, *_) in added_columns.items()
    ]
    version = make_row_change(
        0, "c", 1, schema_version=1, schema_json=json.dumps({"columns": columns})
    )
    envelope = make_envelope(
        **{name: value for name, (_, value, *_) in added_columns.items()}
    )
    topics_path = write_parquet_file(at("topics"), MESSAGES, [message(0, envelope)])
    history_path = write_parquet_file(at("history"), SCHEMA_HISTORY, [version])
    replicate.replicate_all_versions(spark, topics_path, history_path, at("table"))
    row = spark.read.parquet(at("table")).first().asDict()
    expected = {
        "user_id": 7,
        **{
            alias: expected_value
            for *_, alias, expected_value in added_columns.values()
        },
    }
    assert row.items() >= expected.items()


def test_refresh_overwrites_only_changed_dates_and_matches_full_rebuild(spark, at):
    def make_dated_change(row_id, op, pos, day, **overrides):
        return make_row_change(
            row_id,
            op,
            pos,
            after_row=make_row_image(event_time=datetime(2024, 1, day), **overrides),
        )

    inserts = [make_dated_change(day, "c", 1, day) for day in (1, 2, 3, 4)]
    replicate.merge_into_replica(
        spark, write_parquet_file(at("first"), CHANGES, inserts), at("replica")
    )
    daily_totals.build_daily_totals(spark, at("replica"), at("totals"))
    new_changes = [
        make_row_change(1, "d", 2),
        make_dated_change(2, "u", 2, 5),
        make_dated_change(3, "u", 2, 3, user_id=8),
    ]
    log_path = write_parquet_file(at("later"), CHANGES, new_changes)

    changed_totals_df = daily_totals.refresh_daily_totals(
        spark, at("replica"), log_path, at("totals")
    )
    assert [
        event_date.day for event_date in values(changed_totals_df, "event_date")
    ] == [1, 2, 5]
    totals_table = StoredTable(spark, at("totals"))
    assert values(totals_table.read_last_write(), "event_date") == [date(2024, 1, 5)]
    assert daily_totals.refresh_daily_totals(
        spark, at("replica"), log_path, at("totals")
    ).isEmpty()

    replicate.merge_into_replica(spark, log_path, at("replica"))
    rebuilt_df = daily_totals.build_daily_totals(spark, at("replica"), at("rebuilt"))
    assert_same_rows(totals_table.read().toArrow(), rebuilt_df.toArrow())
