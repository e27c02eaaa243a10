"""Tests for message encoding and decoding. All malformed JSON is synthetic test data."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from rowtide.audits.topics import detect_schema_drift
from rowtide.operators.capture import route_topics, snapshot_changes
from rowtide.operators.decode import decode_changes, decode_messages
from rowtide.operators.encode import encode_changes, encode_in_log_order
from rowtide.plans import capture as plans
from rowtide.schemas import ACTIVITY, MESSAGES
from rowtide.sources.topics import read_topics, write_topics
from rowtide.spec import TableSpec
from tests.support import (
    CHANGES,
    DST_GAP_TIME,
    DST_GAP_TIME_MS,
    assert_same_rows,
    make_row_change,
    make_envelope,
    create_dataframe,
    make_row_image,
    message,
    values,
)

BASE_ENVELOPE_JSON = json.dumps(make_envelope())


def make_envelope_with_source(**overrides):
    envelope = make_envelope()
    return {**envelope, "source": {**envelope["source"], **overrides}}


JSON_VARIANTS = [
    BASE_ENVELOPE_JSON,
    f" \n{BASE_ENVELOPE_JSON}\t",
    json.dumps(make_envelope(), sort_keys=True, indent=2),
    json.dumps({"schema": {"op": "x"}, "payload": make_envelope(), "op": "d"}),
    json.dumps(
        {
            **make_envelope(trace={"id": [1]}, payload=1),
            "before": "nonsense",
            "ts_ms": None,
        }
    ),
    BASE_ENVELOPE_JSON.replace('"lamp"', r'"l\u0061mp"').replace('"op"', r'"\u006fp"'),
    BASE_ENVELOPE_JSON.replace("2.5", "25e-1"),
    BASE_ENVELOPE_JSON.replace('"op"', '"extra": {"a": 1, "a": 2}, "op": "x", "op"'),
]
INVALID_MESSAGES_BY_REASON = {
    "bad_json": [
        *(
            "",
            " ",
            "null",
            "7",
            "[]",
            f"[{BASE_ENVELOPE_JSON}]",
            BASE_ENVELOPE_JSON[:-1],
            BASE_ENVELOPE_JSON[:40],
        ),
        BASE_ENVELOPE_JSON.replace('"', "'"),
        *(
            BASE_ENVELOPE_JSON + suffix
            for suffix in (" x", "}", BASE_ENVELOPE_JSON, ",1", "]}", ',{"_seal":1}]}')
        ),
        *(
            BASE_ENVELOPE_JSON.replace("2.5", number)
            for number in ("NaN", "02.5", "2.5,", "+2.5", "2.")
        ),
        BASE_ENVELOPE_JSON.replace("lamp", "la\tmp"),
        {**make_envelope(), "payload": None},
        {**make_envelope(), "payload": "text"},
        BASE_ENVELOPE_JSON.replace('"op"', r'"p\u0061yload": 1, "op"'),
    ],
    "bad_op": [
        "{}",
        {"payload": {}},
        *({**make_envelope(), "op": op} for op in ("C", "c ", ["c"], None)),
    ],
    "bad_source": [
        {**make_envelope(), "source": None},
        *(
            make_envelope_with_source(file=name)
            for name in ("binlog", "", 1, "binlog.1\n", "binlog.٣")
        ),
        *(make_envelope_with_source(pos=pos) for pos in ("4", 4.0, 2**63, None)),
        make_envelope_with_source(row=2**31),
        make_envelope_with_source(ts_ms=2**62),
    ],
    "bad_image": [
        {**make_envelope(), "op": "d"},
        {**make_envelope(), "after": []},
        *(make_envelope(user_id=user) for user in ("7", 7.0, 2**63, True, None)),
        *(make_envelope(product_name=name) for name in (5, True, {}, None)),
        *(make_envelope(product_price=price) for price in ("2.5", "NaN", 1e39)),
        make_envelope(timestamp=2**62),
    ],
}


def messages(spark, bodies):
    return create_dataframe(
        spark, MESSAGES, (message(offset, body) for offset, body in enumerate(bodies))
    )


def test_json_variants_decode_to_same_change(spark):
    changes_df = decode_changes(messages(spark, JSON_VARIANTS), ACTIVITY)
    expected = ("c", "binlog.000001", 4, DST_GAP_TIME, 1, *make_row_image().values())
    actual = values(
        changes_df, "op", "log_file", "log_pos", "changed_at", *ACTIVITY.columns
    )
    assert actual == [expected] * len(JSON_VARIANTS)


@pytest.mark.parametrize("reason", INVALID_MESSAGES_BY_REASON)
def test_invalid_messages_are_rejected_with_reason(spark, reason):
    decoded_df = decode_messages(
        messages(spark, INVALID_MESSAGES_BY_REASON[reason]), ACTIVITY
    )
    expected = [
        (offset, reason, None)
        for offset in range(len(INVALID_MESSAGES_BY_REASON[reason]))
    ]
    assert values(decoded_df, "msg_offset", "rejected_as", "op") == expected


def test_decodes_integer_and_double_prices_as_float(spark):
    bodies = [
        make_envelope(product_price=price) for price in (3, 25.99, 25.989999771118164)
    ]
    prices = values(decode_changes(messages(spark, bodies), ACTIVITY), "product_price")
    assert prices == [3.0, 25.989999771118164, 25.989999771118164]


def test_tombstone_is_neither_valid_nor_rejected(spark):
    decoded_df = decode_messages(messages(spark, [None]), ACTIVITY)
    assert values(decoded_df, "tombstone", "rejected_as", "op") == [(True, None, None)]


def test_delete_emits_envelope_with_explicit_nulls_then_tombstone(spark):
    delete = make_row_change(
        2**40, "d", 9, before_row=make_row_image(product_name=None)
    )
    routed_df = route_topics(create_dataframe(spark, CHANGES, [delete]), "live")
    delete_message, tombstone = (
        encode_changes(routed_df, ACTIVITY).orderBy("seq").collect()
    )
    assert delete_message.topic == "live.shop.user_activity_log"
    assert (tombstone.msg_key, tombstone.msg_value) == (delete_message.msg_key, None)
    assert json.loads(delete_message.msg_key)["payload"] == {"id": 2**40}
    value = json.loads(delete_message.msg_value)
    assert [field["field"] for field in value["schema"]["fields"]] == list(
        value["payload"]
    )
    assert isinstance(value["payload"].pop("ts_ms"), int)
    expected = make_envelope(2**40, "d", 9, product_name=None)
    expected["source"].update(db="shop", table="user_activity_log")
    assert value["payload"] == expected
    assert expected["before"]["timestamp"] == DST_GAP_TIME_MS


@pytest.mark.parametrize("wrapped", [True, False])
def test_encode_decode_round_trips_all_column_types(spark, tmp_path, wrapped):
    values_by_ddl = {
        "code string": 'a "b"\n\\ 한 😀',
        "part int": -1,
        "small smallint": 3,
        "flag boolean": True,
        "single float": 25.99,
        "wide double": 0.1,
        "exact decimal(30,10)": Decimal("12345678901234567890.0000000001"),
        "raw binary": b"\x00\xff",
        "day date": date(1969, 12, 31),
        "wall timestamp_ntz": DST_GAP_TIME,
        "instant timestamp": datetime(2024, 11, 3, 5, 30, tzinfo=timezone.utc),
        "tags array<string>": ["x", None],
    }
    schema = StructType.fromDDL(", ".join(values_by_ddl))
    table = TableSpec(
        "shop", "things", schema, ("code", "part"), source_names={"wall": "op"}
    )
    rows = [
        dict(zip(schema.fieldNames(), values_by_ddl.values())),
        {"code": "", "part": 0},
    ]
    source_df = create_dataframe(spark, schema, rows)
    changes_df = route_topics(snapshot_changes(source_df, table), "shop")
    write_topics(encode_changes(changes_df, table, wrapped), str(tmp_path))
    decoded_df = decode_changes(read_topics(spark, str(tmp_path)), table)
    assert_same_rows(decoded_df.select(*table.columns).toArrow(), source_df.toArrow())


def test_topic_files_preserve_log_order_per_key(spark, tmp_path, as_if_huge):
    changes = [
        make_row_change(1, op, pos, file)
        for file in (999_999, 10**6)
        for pos in range(9)
        for op in "cd"
    ]
    routed_df = route_topics(
        create_dataframe(spark, CHANGES, reversed(changes + changes)), "shop"
    )
    write_topics(encode_in_log_order(routed_df, ACTIVITY), str(tmp_path))
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist() for path in tmp_path.glob("*/*.parquet")
    ]
    assert all(
        rows == sorted(rows, key=lambda row: row["seq"]) for rows in rows_per_file
    )
    written_rows = sorted(
        (row for rows in rows_per_file for row in rows), key=lambda row: row["seq"]
    )
    assert [row["seq"] for row in written_rows] == list(range(1, 55))
    assert [row["op"] if row["msg_value"] else "-" for row in written_rows] == list(
        "cd-" * 18
    )
    assert written_rows[-1]["log_file"] == "binlog.1000000"


def test_schema_drift_uses_last_value_for_duplicate_json_keys(spark):
    after = (
        r'{"a": 1, "a": "1", " b:": "", "c": {"x": 1, "x": 2}, "d": "{}", '
        r'"e\" ": false, "f\u0022 ": null, "g\\u0022": []}'
    )
    bodies = [
        f'{{"after": {after}}}',
        json.dumps({"after": after}),
        f'{{"after": {after}}} x',
    ]
    actual = values(
        detect_schema_drift(messages(spark, bodies)),
        "field_name",
        "json_kind",
        "n_messages",
    )
    expected_types = {" b:": "string", "a": "string", "c": "object", "d": "string"}
    expected_types |= {'e" ': "boolean", 'f" ': "null", r"g\u0022": "array"}
    assert actual == [
        (name, json_type, 1) for name, json_type in expected_types.items()
    ]


def to_message_fields(row):
    """Convert a row to its expected message fields, using source names and epoch milliseconds."""
    epoch = datetime(1970, 1, 1)
    millisecond = timedelta(milliseconds=1)
    return {
        ACTIVITY.source_name(name): (
            (v - epoch) // millisecond if isinstance(v, datetime) else v
        )
        for name, v in row.items()
    }


def test_multi_table_snapshot_includes_all_rows(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = {
        (f"shop.shop.{name}", next(iter(row.values()))): to_message_fields(row)
        for name in ("customer", "orders")
        for row in pq.read_table(data_dir / f"{name}.parquet").to_pylist()
    }
    published = plans.snapshot_many_tables(spark, str(data_dir)).collect()
    assert len(published) == len(expected)
    for row in published:
        after = expected.pop((row.topic, row.row_key))
        assert json.loads(row.msg_value)["payload"]["after"] == after
        assert json.loads(row.msg_key)["payload"] == {next(iter(after)): row.row_key}
        n_nulls = sum(value is None for value in after.values())
        assert (row.op, row.n_members, row.n_nulls) == ("r", len(after), n_nulls)


def test_encoded_sample_log_preserves_all_row_images(spark, data_root):
    data_dir = data_root / "sf0.001"
    changes = pq.read_table(data_dir / "row_changes.parquet").to_pylist()
    expected = [
        [
            fields and to_message_fields({"id": row["id"], **fields})
            for fields in (row["before_row"], row["after_row"])
        ]
        for row in changes
    ]
    msg_values = values(plans.encode_changes(spark, str(data_dir)), "msg_value")
    actual = [
        [body["before"], body["after"]]
        for body in map(json.loads, filter(None, msg_values))
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert msg_values.count(None) == sum(row["op"] == "d" for row in changes)
