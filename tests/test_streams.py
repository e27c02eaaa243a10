"""Tests for streaming jobs with late data, restarts, batch replays and crashes between commits."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.functions.positions import LogPosition
from rowtide.schemas import ACTIVITY, CATALOG, CONNECTOR, INBOX, MESSAGES
from rowtide.sources import results
from rowtide.sources.offsets import save_position, saved_position
from rowtide.sources.stored import StoredTable
from rowtide.sources.topics import read_published
from rowtide.streaming import (
    capture,
    carts,
    ingest,
    monitors,
    replicate,
    sessions,
    traffic,
)
from tests.support import (
    CHANGES,
    DST_GAP_TIME,
    make_action,
    assert_same_rows,
    make_row_change,
    make_envelope,
    make_row_image,
    message,
    make_product,
    write_parquet_file,
    values,
)


def timestamp_after(seconds):
    return DST_GAP_TIME + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Add a source file, run the job to completion and return its target table.

    The job crashes after every commit of a batch and is restarted, so each batch is replayed once
    per table that it writes.
    """
    original_publish = StoredTable._publish
    crashed_tables = set()

    def publish_and_crash(table, base, schema, folders, batch, notes):
        original_publish(table, base, schema, folders, batch, notes)
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id and str(table._root) not in crashed_tables:
            crashed_tables.add(str(table._root))
            raise OSError("staged crash")

    monkeypatch.setattr(StoredTable, "_publish", publish_and_crash)

    def run(job, schema, rows, **kwargs):
        source = write_parquet_file(tmp_path / "source", schema, rows)
        target = str(tmp_path / "target")
        paths = (source, str(tmp_path / "checkpoint"))
        crashed_tables.clear()
        while True:
            try:
                query = job(spark, *paths, target=target, available_now=True, **kwargs)
                query.awaitTermination()
            except StreamingQueryException as error:
                if "staged crash" not in str(error):
                    raise
            else:
                assert crashed_tables
                return StoredTable(spark, target).read()

    return run


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


@pytest.fixture
def catalog(tmp_path):
    return write_parquet_file(tmp_path / "catalog", CATALOG, [make_product(1)])


def test_ingestion_does_not_duplicate_actions_or_reuse_ids(
    spark, deliver, catalog, quarantine
):
    def run_batch(*actions):
        options = {"catalog": catalog, "quarantine": quarantine, "after_id": 10}
        return deliver(ingest.ingest_activity_stream, INBOX, actions, **options)

    run_batch(make_action(8), make_action(7), make_action(6, user_id=None))
    assert values(run_batch(make_action(1)), "action_no", "id") == [
        (1, 13),
        (7, 11),
        (8, 12),
    ]
    quarantined_df = StoredTable(spark, quarantine).read()
    assert values(quarantined_df, "action_no", "violations") == [(6, ["user_id"])]


def test_replica_ignores_stale_changes_in_later_batch(spark, deliver, quarantine):
    def run_batch(*messages):
        return deliver(
            replicate.replicate_stream, MESSAGES, messages, quarantine=quarantine
        )

    # The truncated payload is synthetic test data.
    malformed_message = message(2, "{")
    run_batch(
        message(0, make_envelope(1, "d", 9)),
        message(1, make_envelope(2, "u", 9, user_id=2)),
        malformed_message,
    )
    replica_df = run_batch(
        *(message(2 + row_id, make_envelope(row_id, "c", 5)) for row_id in (1, 2, 3)),
        message(6, None)
    )
    assert values(replica_df, "id", "op", "user_id") == [
        (1, "d", None),
        (2, "u", 2),
        (3, "c", 7),
    ]
    assert values(StoredTable(spark, quarantine).read(), "msg_offset", "msg_value") == [
        (2, "{")
    ]


def test_replica_breaks_ties_by_partition_then_offset_across_batches(
    deliver, quarantine
):
    def run_batch(partition, offset):
        tied_message = message(
            offset, make_envelope(user_id=offset), partition_no=partition
        )
        replica_df = deliver(
            replicate.replicate_stream, MESSAGES, [tied_message], quarantine=quarantine
        )
        return values(replica_df, "user_id")

    assert (run_batch(0, 5), run_batch(1, 2), run_batch(0, 9)) == ([5], [2], [2])


def test_row_history_inserts_late_changes_in_log_order(
    spark, tmp_path, deliver, quarantine
):
    def run_batch(*changes):
        messages = [
            message(pos, make_envelope(1, op, pos, file=pos * 1000))
            for op, pos in changes
        ]
        deliver(
            replicate.maintain_row_history, MESSAGES, messages, quarantine=quarantine
        )
        history_df = replicate.read_row_history(spark, str(tmp_path / "target"))
        return values(history_df, "log_pos", "closed_by")

    assert run_batch(("d", 8)) == []
    assert run_batch(("c", 1), ("c", 9)) == [(1, "d"), (9, None)]
    assert run_batch(("u", 5), ("c", 9)) == [(1, "u"), (5, "d"), (9, None)]


@pytest.fixture
def archive(spark, at):
    def run(*messages):
        source = write_parquet_file(at("source"), MESSAGES, messages)
        query = replicate.archive_topics(
            spark, source, at("checkpoint"), at("target"), True
        )
        query.awaitTermination()
        return spark.read.parquet(at("target"))

    return run


@pytest.mark.parametrize("moved_before_the_crash", [0, 1])
def test_archive_deduplicates_messages_after_crash(
    archive, tmp_path, monkeypatch, moved_before_the_crash
):
    first = message(0, None)
    second = message(1, "", appended_at=timestamp_after(86400))
    remaining_moves = [results._move] * moved_before_the_crash
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="IndexError"
    ):
        patch.setattr(results, "_move", lambda *args: remaining_moves.pop()(*args))
        archive(first, first, second)
    archive_df = archive(first, message(2, None))
    assert values(archive_df, "msg_offset", "msg_value") == [
        (0, None),
        (1, ""),
        (2, None),
    ]
    date_partitions = sorted(path.name for path in tmp_path.glob("target/topic=*/*"))
    assert date_partitions == ["append_date=2024-03-10", "append_date=2024-03-11"]


def test_archive_preserves_arbitrary_topic_names(spark, at, archive):
    topic_names = ["", "007", "a/b"]
    for _ in range(2):
        archive(*(message(0, None, topic=name) for name in topic_names))
    assert values(replicate.read_archive(spark, at("target")), "topic") == topic_names


def test_archive_rejects_messages_with_null_offset(archive):
    with pytest.raises(StreamingQueryException, match="have an offset"):
        archive(message(None, "a"), message(None, "b"))


def test_change_volume_deduplicates_across_batches(deliver):
    deliver(
        monitors.track_change_volume,
        CHANGES,
        [make_row_change(1, "c", 1), make_row_change(2, "c", 2)],
    )
    volume_df = deliver(
        monitors.track_change_volume,
        CHANGES,
        [make_row_change(1, "c", 1), make_row_change(1, "d", 3)],
    )
    assert values(volume_df, "n_inserts", "n_deletes", "net_rows") == [(2, 1, 1)]


def test_product_totals_retract_before_image_on_update(spark, tmp_path, deliver):
    before_row, after_row = (
        make_row_image(event_type="purchase", product_id=n, product_price=n)
        for n in (1, 2)
    )
    insert = make_row_change(1, "c", 1, after_row=before_row)
    update = make_row_change(1, "u", 2, before_row=before_row, after_row=after_row)
    deliver(monitors.track_product_totals, CHANGES, [update])
    deliver(monitors.track_product_totals, CHANGES, [insert, update])
    totals_df = monitors.read_product_totals(spark, str(tmp_path / "target"))
    assert values(totals_df) == [(1, 0, 0.0), (2, 1, 2.0)]


def test_late_message_splits_or_removes_stall(deliver):
    def run_batch(*seconds):
        messages = [
            message(second, None, appended_at=timestamp_after(second))
            for second in seconds
        ]
        return values(
            deliver(monitors.watch_capture_stalls, MESSAGES, messages), "silent_seconds"
        )

    assert (run_batch(0, 7201), run_batch(3600), run_batch(5000)) == (
        [7201],
        [3601],
        [],
    )


def test_hourly_activity_counts_distinct_users_across_batches(deliver, catalog):
    deliver(
        traffic.track_hourly_activity,
        INBOX,
        [make_action(1), make_action(2)],
        catalog=catalog,
    )
    second_batch = [
        make_action(3),
        make_action(4, user_id=8),
        make_action(5, user_id=None, product_id=9),
    ]
    hourly_df = deliver(
        traffic.track_hourly_activity, INBOX, second_batch, catalog=catalog
    )
    assert values(hourly_df, "n_actions", "n_users", "n_unpriced", "cents") == [
        (5, 2, 1, 1000.0)
    ]


def test_unranked_product_can_enter_top_n_in_later_batch(deliver):
    def run_batch(*product_ids):
        views = [make_action(0, product_id=product_id) for product_id in product_ids]
        trending_df = deliver(traffic.track_trending_products, INBOX, views, places=1)
        return values(trending_df, "product_id", "n_views")

    assert (run_batch(1, 1, 2), run_batch(2, 2)) == ([(1, 2)] * 4, [(2, 3)] * 4)


def test_late_action_merges_sessions_across_midnight(deliver):
    def run_batch(*seconds):
        midnight = DST_GAP_TIME.replace(hour=0, minute=0, second=0)
        actions = [
            make_action(second, midnight + timedelta(seconds=second))
            for second in seconds
        ]
        return values(deliver(sessions.track_sessions, INBOX, actions), "n_actions")

    assert (run_batch(-1700, 1900, 9000), run_batch(100), run_batch(0, 3700)) == (
        [1, 1, 1],
        [1, 3],
        [1, 5],
    )


def test_conversions_match_purchase_arriving_before_add_to_cart(deliver):
    def run_batch(*actions):
        rows = [
            make_action(action_no, timestamp_after(second), event_type=event_type)
            for action_no, event_type, second in actions
        ]
        return values(
            deliver(carts.match_conversions, INBOX, rows), "cart_no", "purchase_no"
        )

    assert run_batch((1, "purchase", 3600), (2, "purchase", 3601)) == []
    assert run_batch((3, "add_to_cart", 0)) == [(3, 1)]
    assert run_batch((4, "purchase", 0), (5, "purchase", -1)) == [(3, 1), (3, 4)]


def test_empty_cart_is_deleted_and_late_add_does_not_restore_purchased_items(deliver):
    def run_batch(event_type, second, *product_ids):
        rows = [
            make_action(
                0, timestamp_after(second), event_type=event_type, product_id=product_id
            )
            for product_id in product_ids
        ]
        return values(deliver(carts.track_open_carts, INBOX, rows), "product_ids")

    assert run_batch("add_to_cart", 10, 2, 1, 2) == [[1, 2]]
    assert run_batch("purchase", 10, 1, 2) == []
    assert run_batch("add_to_cart", 5, 1, 3) == [[3]]


def test_capture_resumes_and_still_publishes_late_changes(spark, tmp_path):
    log_path, checkpoint, topics_path, offsets_path = (
        str(tmp_path / name) for name in "lcto"
    )

    def run_batch(*positions):
        write_parquet_file(
            log_path, CHANGES, [make_row_change(1, "u", pos) for pos in positions]
        )
        query = capture.resume_capture(
            spark, log_path, checkpoint, topics_path, offsets_path, available_now=True
        )
        query.awaitTermination()
        return values(read_published(spark, topics_path), "log_pos")

    save_position(spark, offsets_path, CONNECTOR, LogPosition("binlog.000001", 10))
    assert (run_batch(9, 10, 30), run_batch(8, 20)) == ([30], [20, 30])
    assert saved_position(spark, offsets_path, CONNECTOR).log_pos == 30


def test_ingested_actions_are_captured_incrementally(
    spark, tmp_path, catalog, quarantine
):
    inbox_path, log_path, topics_path, *checkpoints = (
        str(tmp_path / name) for name in "ilt12"
    )
    for action_no in range(2):
        write_parquet_file(inbox_path, INBOX, [make_action(action_no)])
        ingest.ingest_activity_stream(
            spark,
            inbox_path,
            checkpoints[0],
            catalog,
            log_path,
            quarantine,
            available_now=True,
        ).awaitTermination()
        capture.capture_inserts_stream(
            spark, log_path, checkpoints[1], topics_path, available_now=True
        ).awaitTermination()
    assert values(read_published(spark, topics_path), "op", "log_pos") == [
        ("c", 1),
        ("c", 2),
    ]


def test_synthetic_rows_are_replicated_end_to_end(spark, tmp_path, catalog, quarantine):
    log_path, topics_path, replica_path, *checkpoints = (
        str(tmp_path / name) for name in "ltr123"
    )
    stages = (
        (ingest.feed_activity, catalog, log_path, 25),
        (capture.capture_inserts_stream, log_path, topics_path),
        (replicate.replicate_stream, topics_path, replica_path, quarantine),
    )
    for _ in range(2):
        for (job, source, *job_args), checkpoint in zip(stages, checkpoints):
            job(
                spark, source, checkpoint, *job_args, available_now=True
            ).awaitTermination()
    replica_table = (
        StoredTable(spark, replica_path).read().select(*ACTIVITY.columns).toArrow()
    )
    assert replica_table.num_rows == 50
    assert_same_rows(replica_table, spark.read.parquet(log_path).toArrow())
