"""Tests for the target and quarantine outputs of the ingestion jobs."""

from datetime import timedelta
from math import sqrt
from queue import Queue

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.jobs import ingest as jobs
from rowtide.operators.generate import TrafficConfig, generate_activity, stream_activity
from rowtide.operators.ingest import check_primary_key, stamp_event_time, validate_rows
from rowtide.plans import ingest as plans
from rowtide.schemas import ACTIVITY, CATALOG, INBOX, dump_schema
from rowtide.sources.tables import JdbcTable
from tests.support import (
    DST_GAP_TIME,
    make_action,
    activity,
    assert_same_rows,
    create_dataframe,
    make_product,
    write_parquet_file,
    values,
)


def make_input_line(line_no, row_id, **fields):
    row = {name: str(value) for name, value in activity(row_id, **fields).items()}
    return {"line_no": line_no, **row}


def test_every_action_is_appended_or_quarantined(spark, tmp_path):
    actions = [
        make_action(9, user_id=9),
        make_action(2),
        make_action(3, product_id=5, user_id=None),
        make_action(4),
    ]
    inbox_path = write_parquet_file(tmp_path / "inbox", INBOX, actions)
    catalog_path = write_parquet_file(tmp_path / "catalog", CATALOG, [make_product(1)])
    log_path = write_parquet_file(
        tmp_path / "log", ACTIVITY.schema, [activity(10, user_id=1)]
    )
    quarantine_path = str(tmp_path / "quarantine")
    appended_df = jobs.ingest_activity(
        spark, inbox_path, catalog_path, log_path, quarantine_path
    )
    assert values(appended_df, "id", "user_id") == [(11, 7), (12, 7), (13, 9)]
    assert values(spark.read.parquet(log_path), "id", "user_id")[0] == (10, 1)
    quarantined = values(spark.read.parquet(quarantine_path), "action_no", "violations")
    assert quarantined == [(3, ["user_id", "product_name", "product_price"])]


def test_new_log_starts_at_id_one(spark, tmp_path):
    inbox_path = write_parquet_file(tmp_path / "inbox", INBOX, [make_action(5)])
    catalog_path = write_parquet_file(tmp_path / "catalog", CATALOG, [make_product(1)])
    output_paths = (str(tmp_path / "log"), str(tmp_path / "quarantine"))
    assert values(
        jobs.ingest_activity(spark, inbox_path, catalog_path, *output_paths), "id"
    ) == [1]


def test_event_time_defaults_to_current_timestamp(spark):
    result_df = stamp_event_time(spark.range(1), sources=())
    event_time, now = result_df.select("event_time", F.localtimestamp()).first()
    assert event_time == now.replace(microsecond=0)


def test_validation_counts_code_points_and_allows_unusual_values(spark):
    rows = [
        activity(1, product_name="한" * 255, event_type="😀" * 50),
        activity(2, product_name="", product_price=-1.0, event_type="refund"),
        activity(3, product_name="x" * 256, event_type=" " * 51),
        activity(4, product_price=float("nan"), event_time=None),
    ]
    valid_df, rejected_df = validate_rows(
        create_dataframe(spark, ACTIVITY.schema, rows), ACTIVITY
    )
    assert values(valid_df, "id") == [1, 2]
    assert values(rejected_df, "id", "violations") == [
        (3, ["product_name", "event_type"]),
        (4, ["product_price", "event_time"]),
    ]


def test_reloading_dump_appends_no_rows(spark, tmp_path):
    lines = [
        make_input_line(1, 5, product_price="$2"),
        make_input_line(2, "+5"),
        make_input_line(3, "005"),
        make_input_line(4, 1),
    ]
    dump_path = write_parquet_file(tmp_path / "dump", dump_schema(ACTIVITY), lines)
    log_path = write_parquet_file(
        tmp_path / "log", ACTIVITY.schema, [activity(1, user_id=1)]
    )
    quarantine_path = str(tmp_path / "quarantine")
    jobs.load_dump(spark, dump_path, log_path, quarantine_path)
    quarantined = values(
        spark.read.parquet(quarantine_path), "line_no", "id", "outcome"
    )
    assert quarantined == [
        (1, "5", "invalid"),
        (3, "005", "id_repeated"),
        (4, "1", "id_taken"),
    ]
    assert "loaded" not in values(
        jobs.load_dump(spark, dump_path, log_path, quarantine_path), "outcome"
    )
    assert values(spark.read.parquet(log_path), "id", "user_id") == [(1, 1), (5, 7)]
    assert check_primary_key(spark.read.parquet(log_path), ["id"]).isEmpty()


def test_load_retry_does_not_duplicate_quarantined_rows(spark, at):
    dump_path = write_parquet_file(
        at("dump"),
        dump_schema(ACTIVITY),
        [make_input_line(1, "five"), make_input_line(2, 1)],
    )
    log_path = write_parquet_file(at("log"), ACTIVITY.schema, [activity(1)])
    for _ in range(2):
        jobs.load_dump(spark, dump_path, log_path, at("refused"))
    quarantined = values(spark.read.parquet(at("refused")), "line_no", "outcome")
    assert quarantined == [(1, "invalid"), (2, "id_taken")]


def test_validation_writes_typed_rows_and_raw_rejects(spark, tmp_path):
    lines = [
        make_input_line(1, 1, product_price=" 25e-1"),
        make_input_line(2, 2, product_price="1e39"),
    ]
    dump_path = write_parquet_file(tmp_path / "dump", dump_schema(ACTIVITY), lines)
    valid_path = str(tmp_path / "valid")
    rejected_path = str(tmp_path / "rejected")
    jobs.validate_dump(spark, dump_path, valid_path, rejected_path)
    assert values(spark.read.parquet(valid_path), "product_price") == [2.5]
    assert values(spark.read.parquet(rejected_path), "product_price") == ["1e39"]


def test_land_by_date_overwrites_all_existing_partitions(spark, tmp_path):
    next_day_row = activity(2, event_time=DST_GAP_TIME + timedelta(days=1))
    target_path = str(tmp_path / "dated")
    source_path = write_parquet_file(
        tmp_path / "a", ACTIVITY.schema, [activity(1), next_day_row]
    )
    initial_df = jobs.land_by_date(spark, source_path, target_path)
    partitions = sorted(path.split("/")[-2] for path in initial_df.inputFiles())
    assert partitions == ["event_date=2024-03-10", "event_date=2024-03-11"]
    rerun_df = jobs.land_by_date(
        spark,
        write_parquet_file(tmp_path / "b", ACTIVITY.schema, [next_day_row]),
        target_path,
    )
    assert (
        values(rerun_df, "id") == values(spark.read.parquet(target_path), "id") == [2]
    )
    assert pq.read_table(target_path)["id"].to_pylist() == [2]
    assert [path.name for path in tmp_path.glob("dated/[!_.]*")] == [
        "event_date=2024-03-11"
    ]


def test_jdbc_ingest_omits_ids_and_quarantines_idempotently(spark, at, monkeypatch):
    inbox_path = write_parquet_file(
        at("inbox"), INBOX, [make_action(1), make_action(2, user_id=None)]
    )
    catalog_path = write_parquet_file(at("catalog"), CATALOG, [make_product(1)])
    appended_columns = []
    monkeypatch.setattr(
        JdbcTable, "read", lambda *_: create_dataframe(spark, ACTIVITY.schema, [])
    )
    monkeypatch.setattr(
        JdbcTable, "append", lambda _, df: appended_columns.append(df.columns)
    )
    for _ in range(2):
        # The JDBC URL is a test placeholder.
        jdbc_table = JdbcTable("jdbc:example:", "log")
        jobs.ingest_activity(spark, inbox_path, catalog_path, jdbc_table, at("refused"))
    assert appended_columns == [ACTIVITY.fields] * 2
    assert values(spark.read.parquet(at("refused")), "action_no") == [2]


def test_removes_all_duplicates(spark, tmp_path):
    rows = [activity(3), activity(1), activity(2), activity(4, event_type="View")]
    source_path = write_parquet_file(tmp_path / "log", ACTIVITY.schema, rows)
    deduped_path = str(tmp_path / "cleaned")
    assert values(jobs.remove_duplicates(spark, source_path, deduped_path)) == [
        (2, 1, 3),
        (3, 1, 3),
    ]
    assert values(spark.read.parquet(deduped_path), "id") == [1, 4]
    assert jobs.remove_duplicates(
        spark, deduped_path, str(tmp_path / "again")
    ).isEmpty()


@pytest.fixture
def catalog(spark):
    invalid_products = [
        make_product(90, None),
        make_product(91, "x" * 256),
        make_product(92, price=1e39),
    ]
    valid_products = [make_product(n, f"item {n}", n + 0.5) for n in range(20)]
    return create_dataframe(spark, CATALOG, valid_products + invalid_products)


def test_generated_values_are_uniform_and_independent(catalog):
    events = (
        generate_activity(catalog, 60_000, TrafficConfig(start=DST_GAP_TIME))
        .toArrow()
        .to_pandas()
    )
    assert sorted(events["id"]) == list(range(1, 60_001))
    assert (
        (events["event_time"] - DST_GAP_TIME).dt.total_seconds() == events["id"] - 1
    ).all()
    assert (events["product_price"] == events["product_id"] + 0.5).all()
    assert set(events["user_id"]) == set(range(101, 201))
    cardinalities = {
        ("user_id",): 100,
        ("product_id",): 20,
        ("user_id", "event_type"): 300,
    }
    for columns, cardinality in {
        **cardinalities,
        ("user_id", "product_id"): 2000,
    }.items():
        counts = events.groupby(list(columns)).size()
        expected = len(events) / cardinality
        assert len(counts) == cardinality
        assert (counts - expected).abs().max() < 5 * sqrt(expected)


def test_generated_rows_depend_on_seed_not_partitioning(request, catalog):
    baseline = generate_activity(catalog, 500, TrafficConfig(seed=3)).toArrow()
    reseeded = generate_activity(catalog, 500, TrafficConfig(seed=4)).toArrow()
    assert baseline.sort_by("id")["user_id"] != reseeded.sort_by("id")["user_id"]
    request.getfixturevalue("as_if_huge")
    rerun_df = generate_activity(catalog.repartition(5), 500, TrafficConfig(seed=3))
    assert_same_rows(rerun_df.toArrow(), baseline)


def test_generates_no_rows_without_valid_products(catalog):
    result_df = generate_activity(
        catalog.where("product_id >= 90"), 10, TrafficConfig()
    )
    assert (result_df.columns, result_df.count()) == (ACTIVITY.columns, 0)


def test_synthetic_stream_matches_batch_output_across_restarts(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    streamed_df = plans.stream_activity(spark, data_dir)
    products_df = spark.read.parquet(f"{data_dir}/product_catalog.parquet")
    assert streamed_df.count() >= plans.generate_activity(spark, data_dir).count() > 0
    batch_df = generate_activity(products_df, streamed_df.count(), TrafficConfig())
    assert_same_rows(streamed_df.toArrow(), batch_df.toArrow())


def test_micro_batch_size_is_multiple_of_rows_per_second(catalog, tmp_path):
    batches = Queue()
    writer = stream_activity(catalog, 40, TrafficConfig()).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batches.put(values(batch_df, "id"))
    )
    query = writer.option("checkpointLocation", str(tmp_path)).start()
    try:
        while not (ids := batches.get(timeout=60)):
            continue
    finally:
        query.stop()
    assert (len(ids) % 40, ids) == (0, list(range(1, len(ids) + 1)))
