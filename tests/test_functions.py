"""Edge-case tests for column expressions."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, LongType, StructType, TimestampNTZType

from rowtide.functions import clock, money
from rowtide.functions.positions import file_number, log_file_sort_key
from rowtide.functions.text import matches_include_list, parse_text
from tests.support import DST_GAP_TIME, DST_GAP_TIME_MS, create_dataframe


@pytest.fixture
def assert_maps(spark):
    def assert_cases(column_fn, input_type, cases):
        df = create_dataframe(
            spark, StructType.fromDDL(f"x {input_type}"), ({"x": x} for x in cases)
        )
        results = [result for (result,) in df.select(column_fn(F.col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_floors_dst_gap_and_pre_epoch_timestamps(assert_maps):
    in_dst_gap = DST_GAP_TIME.replace(microsecond=999_999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_500)
    seconds = {
        in_dst_gap: DST_GAP_TIME,
        pre_epoch: pre_epoch.replace(microsecond=0),
        None: None,
    }
    assert_maps(clock.floor_second, "timestamp_ntz", seconds)
    hours = {
        in_dst_gap: datetime(2024, 3, 10, 2),
        pre_epoch: datetime(1969, 12, 31, 23),
    }
    assert_maps(clock.floor_hour, "timestamp_ntz", hours)
    assert_maps(
        clock.epoch_seconds,
        "timestamp_ntz",
        {in_dst_gap: DST_GAP_TIME_MS // 1000, pre_epoch: -1},
    )
    assert_maps(
        clock.epoch_millis,
        "timestamp_ntz",
        {in_dst_gap: DST_GAP_TIME_MS + 999, pre_epoch: -1},
    )
    assert_maps(clock.week_start, "timestamp_ntz", {in_dst_gap: date(2024, 3, 4)})


def test_from_epoch_millis_returns_null_when_out_of_range(assert_maps):
    cases = {
        DST_GAP_TIME_MS: DST_GAP_TIME,
        -62_135_596_800_000: datetime.min,
        -62_135_596_800_001: None,
        253_402_300_800_000: None,
        2**63 - 1: None,
    }
    assert_maps(clock.from_epoch_millis, "bigint", cases)


def test_wall_clock_rejects_timezone_aware_datetime(spark):
    with pytest.raises(ValueError, match="without a zone"):
        clock.wall_clock(datetime.now(timezone.utc))


def test_cents_rounds_half_away_from_zero(assert_maps):
    cases = {0.125: 13, -0.125: -13, 25.99: 2599, 2.0**127: 2.0**127 * 100}
    assert_maps(money.cents, "float", cases)


def test_balance_preserves_precision_when_extreme_prices_cancel(spark):
    entries = [(1e20, 1), (3e38, 1), (0.01, 1), (None, 1), (1e20, -1), (3e38, -1)]
    df = spark.createDataFrame(entries, "price float, sign int")
    delta_columns = money.balance_delta_columns(F.col("price"), F.col("sign"))
    assert df.agg(money.balance(*map(F.sum, delta_columns.values()))).first()[0] == 0.01


def test_parses_integers_strictly(assert_maps):
    valid = {" +007\t": 7, "0" * 30 + "1": 1, str(-(2**63)): -(2**63), "7\n": 7}
    invalid = ("", "7.0", "1e2", "7L", "٧", "7\xa0", "\x007", "- 7", str(2**63), None)
    cases = {**valid, **dict.fromkeys(invalid)}
    assert_maps(lambda text: parse_text(text, LongType()), "string", cases)


def test_parses_prices_to_nearest_float(assert_maps):
    # An intermediate cast to double would round the last value down to 16777216.
    valid = {"1.25E2": 125.0, "-.5": -0.5, "2.": 2.0, "16777217.0000000001": 16777218.0}
    invalid = ("NaN", "Infinity", "1e39", "1f", "0x1p3", "1,5", ".", "e5")
    cases = {**valid, **dict.fromkeys(invalid)}
    assert_maps(lambda text: parse_text(text, FloatType()), "string", cases)


def test_parses_timestamps_strictly(assert_maps):
    valid = {
        " 2024-03-10 02:30:07.9999999": DST_GAP_TIME,
        "0001-01-01 00:00:00": datetime.min,
    }
    invalid = (
        *(
            "2023-02-29 00:00:00",
            "0000-01-01 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01",
        ),
        *("2024-01-01 00:00:60", "2024-01-01T00:00:00", "2024-01-01 00:00:00Z", "now"),
    )
    cases = {**valid, **dict.fromkeys(invalid)}
    assert_maps(lambda text: parse_text(text, TimestampNTZType()), "string", cases)


def test_log_files_sort_by_numeric_suffix_of_any_length(spark):
    names = [
        "z.000",
        "y.0007",
        "x.999999",
        "b.1000000",
        "9" * 30,
        "a1" + "0" * 30,
        "2" + "0" * 30,
    ]
    files_df = spark.createDataFrame(
        [(name,) for name in [*reversed(names), "7"]], "name string"
    )
    grouped_df = files_df.groupBy(log_file_sort_key(files_df.name).alias("order")).agg(
        {"name": "max"}
    )
    assert [name for _, name in grouped_df.orderBy("order").collect()] == names


def test_file_number_extracts_numeric_suffix(assert_maps):
    cases = {
        "binlog.000007": 7,
        "db2-bin.1000000": 10**6,
        "9" * 30: 2**63 - 1,
        None: None,
    }
    assert_maps(file_number, "string", cases)


@pytest.mark.parametrize(
    ("include_list", "cases"),
    [
        (
            "shop",
            {
                "shop": True,
                "SHOP": True,
                "shop_test": False,
                "shop\n": False,
                "ſhop": False,
            },
        ),
        ("a|b, c[0-9]{1,2}", {"a": True, "ab": False, "c12": True, "c123": False}),
        (r"x\,y,[,]", {"x,y": True, ",": True, "y": False}),
        (None, {"anything": True}),
        (" ", {"anything": True}),
    ],
)
def test_include_lists_match_whole_names(assert_maps, include_list, cases):
    assert_maps(lambda name: matches_include_list(name, include_list), "string", cases)
