"""Test jobs that read full topic archives. The malformed messages are synthetic."""

import base64
import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from rowtide.jobs import archive, capture, replicate
from rowtide.operators.notices import describe_versions
from rowtide.schemas import (
    ACTIVITY,
    MESSAGES,
    RANGE_READS,
    feed_schema,
    range_rows_schema,
    replica_schema,
)
from rowtide.sources.topics import read_published
from rowtide.spec import TableSpec
from rowtide.streaming.snapshot import replay_snapshot, snapshot_in_chunks
from tests.support import (
    CHANGES,
    DST_GAP_TIME,
    DST_GAP_TIME_MS,
    activity,
    make_row_change,
    make_envelope,
    create_dataframe,
    make_row_image,
    message,
    write_parquet_file,
    values,
)


@pytest.fixture
def archived(at):
    def write_messages(*bodies, **columns):
        messages = (
            message(offset, body, **columns) for offset, body in enumerate(bodies)
        )
        return write_parquet_file(at("archive"), MESSAGES, messages)

    return write_messages


def test_repartitioning_orders_changes_and_maps_every_old_offset(spark, at, archived):
    bodies = (
        make_envelope(-1, "d", 1, 10**6),
        None,
        make_envelope(3, "u", 9),
        "{",
        make_envelope(3, "u", 9),
    )
    source = archived(*bodies, make_envelope(-1, "c", 9), make_envelope(4, "c", 1))
    result_df = archive.repartition_topics(
        spark, source, at("new"), at("map"), at("invalid"), 4
    )
    assert values(
        result_df, "partition_no", "msg_offset", "msg_key", "old_msg_offset"
    ) == [
        (0, 0, '{"id":4}', 6),
        (3, 0, '{"id":-1}', 5),
        (3, 1, '{"id":3}', 4),
        (3, 2, '{"id":-1}', 0),
        (3, 3, '{"id":-1}', 0),
    ]
    offset_map = values(
        spark.read.parquet(at("map")), "msg_offset", "new_partition", "new_offset"
    )
    assert offset_map == [(0, 3, 2), (2, 3, 1), (4, 3, 1), (5, 3, 0), (6, 0, 0)]
    assert values(spark.read.parquet(at("invalid")), "msg_value") == ["{"]


def test_anonymisation_changes_only_user_ids(spark, at, archived):
    def make_body(before, after, wrapped=False):
        envelope = make_envelope(
            op="u", user_id="AFTER", extra={"user_id": 8}, note='"user_id": 8'
        )
        envelope["before"] = {"user_id": "BEFORE", "price": "PRICE"}
        text = json.dumps(
            {"payload": envelope, "after": {"user_id": 8}} if wrapped else envelope,
            indent=1,
        )
        text = text.replace('"user_id": "AFTER"', f'"user\\u005fid" :{after}')
        return text.replace('"BEFORE"', before).replace('"PRICE"', "1.0e2")

    log = [
        activity(1),
        activity(2, user_id=8, event_time=DST_GAP_TIME.replace(second=6)),
    ]
    replica = [
        {"id": 1, "user_id": 9},
        {"id": 2, "user_id": None},
        {"id": 3, "user_id": 7},
    ]
    bodies = (
        make_body("7", "8"),
        make_body("9", "7", True),
        make_body("0", "7"),
        make_body('"8"', "7"),
        None,
        "{8",
    )
    sources = (
        write_parquet_file(at("log"), ACTIVITY.schema, log),
        write_parquet_file(at("replica"), replica_schema(ACTIVITY), replica),
        archived(*bodies),
    )
    archived(bodies[0])
    result_df = archive.anonymise_inactive_users(
        spark, *sources, at("out"), DST_GAP_TIME
    )
    assert values(result_df, "msg_offset", "rewritten", "msg_value") == [
        (0, True, make_body("7", "0")),
        (1, True, make_body("0", "7", True)),
        *((offset, False, bodies[offset]) for offset in (2, 3, 4)),
    ]
    assert values(spark.read.parquet(at("out/log")), "id", "user_id") == [
        (1, 7),
        (2, 0),
    ]
    assert values(spark.read.parquet(at("out/replica")), "user_id") == [0, 7, None]
    assert values(spark.read.parquet(at("out/invalid")).drop("topic")) == [
        (0, 5, "bad_json")
    ]


def test_derives_schema_history_from_ddl_events_and_resolves_versions(
    spark, at, archived
):
    def make_ddl_event(file, pos, column_names, **overrides):
        columns = [
            {"name": name, "type": "int", "nullable": True} for name in column_names
        ]
        source = {
            "db": "shop",
            "table": "user_activity_log",
            "file": f"binlog.{file}",
            "pos": pos,
        }
        latest_definition = {"columns": columns, "primary_key": ["a"], **overrides}
        return {"source": source, "tableChanges": ["superseded", latest_definition]}

    invalid_events = (
        *(
            "{",
            None,
            make_ddl_event("x", 1, "a"),
            make_ddl_event(1, "4", "a"),
            make_ddl_event(1, 1, [7]),
        ),
        *(
            make_ddl_event(1, 1, "a", primary_key="a"),
            {**make_ddl_event(1, 1, "a"), "tableChanges": []},
        ),
        make_ddl_event(1, 1, "a", primary_key=[None]),
    )
    superseding_event = {"payload": make_ddl_event(10**6, 2, "Cac")}
    valid_events = (
        make_ddl_event(10**6, 2, "ab"),
        superseding_event,
        make_ddl_event(999_999, 5, "acd"),
    )
    source = archived(*valid_events, *invalid_events, topic="shop")
    history_df = archive.derive_schema_history(
        spark, source, at("history"), at("others")
    )
    positions = [(4, 999_999), (5, 999_999), (5, 999_999), (1, 10**6), (2, 10**6)]
    changes_df = create_dataframe(
        spark, CHANGES, [make_row_change(1, "u", *position) for position in positions]
    )
    versions_df = describe_versions(history_df, changes_df).drop(
        "db_name", "table_name", "column_types"
    )
    assert values(versions_df) == [
        (1, "binlog.999999", 5, [*"acd"], ["a"], [*"acd"], [], 2),
        (2, "binlog.1000000", 2, [*"Cac"], ["a"], ["C"], ["d"], 1),
    ]
    first_schema = json.loads(
        history_df.filter("schema_version = 1").first()["schema_json"]
    )
    assert first_schema == valid_events[2]["tableChanges"][-1]
    assert spark.read.parquet(at("others")).count() == len(invalid_events)


def test_decodes_logical_types_using_per_message_schema(spark, at, archived):
    def make_typed_body(field, type_name, value, scale=2):
        field_schema = {
            "field": field,
            "name": f"example.{type_name}",
            "parameters": {"scale": str(scale)},
        }
        schema = {
            "fields": [{"field": "op"}, {"field": "after", "fields": [field_schema]}]
        }
        return {"schema": schema, "payload": {"after": {field: value}}}

    def make_price_body(unscaled, num_bytes, scale=2):
        encoded = base64.b64encode(
            unscaled.to_bytes(num_bytes, "big", signed=True)
        ).decode()
        return make_typed_body("price", "Decimal", encoded, scale)

    valid_cases = [
        (make_typed_body("day", "Date", 19800), date(2024, 3, 18)),
        (make_typed_body("day", "Date", None), None),
        (make_typed_body("time", "Timestamp", DST_GAP_TIME_MS), DST_GAP_TIME),
        (
            make_typed_body("time", "MicroTimestamp", -1),
            datetime(1969, 12, 31, 23, 59, 59, 999_999),
        ),
        (make_price_body(-129, 2), Decimal("-1.29")),
        (make_price_body(128, 2, scale=0), Decimal(128)),
        (make_price_body(12300, 2, scale=4), Decimal("1.23")),
        (make_price_body(-(10**24) - 1, 11), Decimal("-10000000000000000000000.01")),
    ]
    invalid_bodies = [
        *(make_typed_body("day", "Date", value) for value in ("19800", 1.5, 2**62)),
        make_typed_body("time", "Unknown", 1),
        *(
            make_price_body(12345, 2, scale=4),
            make_price_body(10**31, 14),
            make_typed_body("price", "Decimal", "not base64!"),
        ),
    ]
    source = archived(
        *(body for body, _ in valid_cases), *invalid_bodies, "{", {"payload": {}}, None
    )
    row_schema = "day date, time timestamp_ntz, price decimal(30,2)"
    decoded_df = archive.decode_logical_types(
        spark, source, at("rows"), at("misfits"), row_schema
    )
    actual = [
        row.day or row.time or row.price
        for _, row in values(decoded_df, "msg_offset", "row")
    ]
    assert actual == [value for _, value in valid_cases]
    reasons = values(spark.read.parquet(at("misfits")), "reason")
    assert reasons == ["bad_image", "bad_json", *["bad_value"] * len(invalid_bodies)]


def test_tables_with_different_schemas_round_trip_in_one_run(spark, data_root, at):
    tables = []
    for name in ("customer", "orders"):
        path = str(data_root / f"sf0.001/{name}.parquet")
        schema = spark.read.parquet(path).schema
        tables.append((path, TableSpec("shop", name, schema, key=(schema[0].name,))))
    capture.publish_snapshots(spark, tables, at("topics"), at("offsets"))
    specs = [table for _, table in tables]
    replicate.replicate_tables(spark, at("topics"), specs, at("tables"), at("invalid"))
    for path, table in tables:
        replica_df = spark.read.parquet(at(f"tables/{table.topic('shop')}"))
        assert values(replica_df) == values(spark.read.parquet(path))
    assert spark.read.parquet(at("invalid")).isEmpty()


def test_chunked_snapshot_resumes_interrupted_range_and_prefers_streamed_changes(
    spark, at
):
    def run_snapshot(changes, reads, fetched):
        feed_rows = ({**row, "feed_no": row["log_pos"]} for row in changes)
        write_parquet_file(at("feed"), feed_schema(ACTIVITY), feed_rows)
        write_parquet_file(at("reads"), RANGE_READS, reads)
        rows = (activity(row_id, read_no=read_no) for read_no, row_id in fetched)
        write_parquet_file(at("fetched"), range_rows_schema(ACTIVITY), rows)
        paths = map(at, ("feed", "checkpoint", "reads", "fetched", "topics"))
        snapshot_in_chunks(
            spark, *paths, ranges_per_step=1, available_now=True
        ).awaitTermination()
        return values(
            replay_snapshot(spark, at("topics")), "id", "op", "user_id", "n_streamed"
        )

    def make_range_read(read_no, start_id, pos, finished_at=DST_GAP_TIME):
        id_range = {"id_from": start_id, "id_to": start_id + 9}
        return make_row_change(
            0, "r", pos, read_no=read_no, finished_at=finished_at, **id_range
        )

    concurrent_update = make_row_change(1, "u", 10, after_row=make_row_image(user_id=8))
    first_result = run_snapshot(
        [concurrent_update],
        [make_range_read(1, 0, 10), make_range_read(2, 10, 20, None)],
        [(1, 1), (1, 2), (2, 13)],
    )
    assert first_result == [(1, "u", 8, 1), (2, "r", 7, 0)]
    later_changes = [
        make_row_change(11, "u", 29, after_row=make_row_image(user_id=6)),
        make_row_change(12, "d", 31),
        concurrent_update,
    ]
    second_result = run_snapshot(
        later_changes, [make_range_read(3, 10, 30)], [(3, 11), (3, 11), (3, 12)]
    )
    assert second_result == [*first_result, (11, "r", 7, 1), (12, "d", None, 1)]
    assert read_published(spark, at("topics")).filter("op = 'r'").count() == 4
