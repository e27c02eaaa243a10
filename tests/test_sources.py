"""Tests for reading tables and topics and writing stored tables."""

from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.positions import LogPosition
from rowtide.schemas import ACTIVITY, MESSAGES, OFFSETS
from rowtide.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    shared_folder,
)
from rowtide.sources import keyed
from rowtide.sources.keyed import KeyedTable
from rowtide.sources.offsets import save_position, saved_position
from rowtide.sources.results import replace_result
from rowtide.sources.stored import DEFAULT_KEEP_VERSIONS, BatchId, StoredTable
from rowtide.sources.tables import JdbcTable, append_rows, read_table, stream_table
from rowtide.sources.topics import KafkaTopics, from_kafka_records
from rowtide.spec import TableSpec
from tests.support import (
    DST_GAP_TIME,
    activity,
    create_dataframe,
    write_parquet_file,
    values,
)

PAIR_SCHEMA = StructType().add("part", "string").add("n", "long")


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_dataframe(
        spark, PAIR_SCHEMA, ({"part": part, "n": n} for part, n in rows)
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), ["part"])


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_missing_declared_column_raises(spark, tmp_path, read):
    source_path = write_parquet_file(
        tmp_path, StructType(ACTIVITY.schema.fields[:-1]), [activity(1)]
    )
    with pytest.raises(ValueError, match="event_time"):
        read(spark, source_path, ACTIVITY.schema)


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path / "absent"), ACTIVITY.schema)


def test_append_preserves_duplicates_in_parquet_and_stored_tables(
    spark, tmp_path, pairs
):
    parquet_path = str(tmp_path / "plain")
    stored_path = str(tmp_path / "stored")
    StoredTable(spark, stored_path, ["part"]).create(PAIR_SCHEMA)
    for target_path in (parquet_path, stored_path):
        append_rows(pairs(("a", 1)), target_path)
        append_rows(pairs(("a", 1)), target_path)
        assert values(read_table(spark, target_path, PAIR_SCHEMA)) == [
            ("a", 1),
            ("a", 1),
        ]


def test_reader_keeps_snapshot_after_table_is_replaced(table, pairs):
    snapshot_df = table.replace(pairs(("a", 1), ("b", 2))).read()
    table.replace(snapshot_df.filter("part = 'a'").withColumn("n", F.col("n") + 10))
    assert values(snapshot_df) == [("a", 1), ("b", 2)]
    assert values(table.read()) == [("a", 11)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, table, pairs):
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(table.read().withColumn("n", F.expr("1 div (n - 1)")))
    assert values(StoredTable(spark, str(tmp_path)).read()) == [("a", 1)]


def test_uncommitted_rows_cannot_be_read(spark, tmp_path, table, pairs, monkeypatch):
    monkeypatch.setattr(table, "_publish", lambda *_: None)
    table.replace(pairs(("a", 1)))
    with pytest.raises(FileNotFoundError, match="No table was committed"):
        read_table(spark, str(tmp_path), PAIR_SCHEMA)


def test_replace_partitions_overwrites_only_target_partitions(table, pairs):
    special_chars = "a/b=c%41 *[é]"
    table.replace(pairs((special_chars, 1), (None, 2), ("007", 3), ("kept", 4)))
    untouched_files = table.read({("kept",)}).inputFiles()
    target_partitions = table.partitions_of(
        pairs((special_chars, 0), (None, 0), ("007", 0))
    )
    assert values(table.read().filter(table.is_in(target_partitions)), "n") == [1, 2, 3]
    table.replace_partitions(pairs((special_chars, 5), (None, 6)), target_partitions)
    assert values(table.read()) == [(special_chars, 5), ("kept", 4), (None, 6)]
    assert table.read({("kept",)}).inputFiles() == untouched_files


def test_batch_append_is_idempotent_per_query(table, pairs):
    for n, batch_id in enumerate(
        [BatchId("q", 0), BatchId("q", 0), BatchId("other", 0)]
    ):
        table.append(pairs(("a", n)), batch_id, {"last": n})
    assert values(table.read(), "n") == [0, 2]
    assert values(table.read_last_write("q"), "n") == [0]
    assert table.notes == {"last": 2}


def test_stored_table_rejects_directory_with_unrelated_files(tmp_path, table, pairs):
    write_parquet_file(tmp_path, PAIR_SCHEMA, [{"part": "a", "n": 1}])
    with pytest.raises(FileExistsError, match="not a stored table"):
        table.create(PAIR_SCHEMA)
    with pytest.raises(FileExistsError, match="not a stored table"):
        table.replace(pairs(("b", 2)))


def test_append_rejects_schema_mismatch(table, pairs):
    table.append(pairs(("a", 1)))
    with pytest.raises(ValueError, match="has columns"):
        table.append(pairs(("a", 2)).withColumn("n", F.lit("text")))


def test_compaction_retires_directories_without_deleting_them(table, pairs):
    table.append(pairs(("a", 1), ("b", 2)))
    table.append(pairs(("a", 3)), BatchId("q", 0))
    table.compact()
    assert values(table.read()) == [("a", 1), ("a", 3), ("b", 2)]
    assert values(table.read_last_write("q")) == [("a", 3)]
    retired_dirs = [Path(path) for path in table.retired_folders()]
    assert [(path.name, path.is_dir()) for path in retired_dirs] == [
        ("part=a", True)
    ] * 2


def upsert(stored, new):
    return stored.join(new, "n", "left_anti").unionByName(new)


def test_keyed_merge_rewrites_only_affected_buckets(
    spark, tmp_path, pairs, monkeypatch
):
    recent_key = 800 * 2**keyed.RANGE_BITS
    KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["n"], sequential=True).replace(
        pairs(("old", 1), ("old", recent_key), ("old", recent_key + 1))
    )
    monkeypatch.setattr(keyed, "RANGE_BITS", 3)
    reopened_table = KeyedTable(
        spark, str(tmp_path), PAIR_SCHEMA, ["n"], sequential=True
    )
    reopened_table.merge(pairs(("new", recent_key), ("new", recent_key + 2)), upsert)
    expected = [
        ("new", recent_key),
        ("new", recent_key + 2),
        ("old", 1),
        ("old", recent_key + 1),
    ]
    assert values(reopened_table.read()) == expected
    assert 1 not in values(StoredTable(spark, str(tmp_path)).read_last_write(), "n")


@pytest.mark.parametrize("sequential", [True, False])
def test_single_row_merge_has_bounded_write_amplification(
    spark, tmp_path, pairs, monkeypatch, sequential
):
    monkeypatch.setattr(keyed, "RANGE_BITS", 9)
    monkeypatch.setattr(keyed, "MAX_BUCKET_BYTES", 20_000)
    keyed_table = KeyedTable(spark, str(tmp_path), PAIR_SCHEMA, ["n"], sequential)
    for row_count in (2000, 16_000):
        keyed_table.merge(
            spark.range(row_count).selectExpr("md5(string(id)) AS part", "id AS n"),
            upsert,
        )
        keyed_table.merge(pairs(("new", 7)), upsert)
        assert StoredTable(spark, str(tmp_path)).read_last_write().count() <= 512
    assert (keyed_table.read().count(), values(keyed_table.read().filter("n = 7"))) == (
        16_000,
        [("new", 7)],
    )


def test_retention_bounds_disk_usage_and_preserves_previous_run_files(
    spark, tmp_path, table, pairs
):
    StoredTable(spark, str(tmp_path), ["part"]).replace(pairs(("a", -1), ("b", -1)))
    for n in range(20):
        table.replace_partitions(
            pairs(("a", n), *[("c", n)] * (n == 0)), {("a",)}, BatchId("q", n)
        )
    assert values(StoredTable(spark, str(tmp_path)).read()) == [
        ("a", 19),
        ("b", -1),
        ("c", 0),
    ]
    retained_versions = 1 + DEFAULT_KEEP_VERSIONS
    assert len(list(tmp_path.glob("_write=*/part=a"))) == 1 + retained_versions
    assert len(list(tmp_path.glob("_commits/*.json"))) == 1 + retained_versions


def test_empty_append_creates_no_data_directory(spark, tmp_path, pairs):
    quarantine_table = StoredTable(spark, str(tmp_path))
    quarantine_table.append(pairs(), BatchId("q", 0))
    assert quarantine_table.has_batch(BatchId("q", 0)) and not list(
        tmp_path.glob("_write=*")
    )


def test_replace_result_preserves_data_on_failure_and_can_overwrite_its_input(
    spark, tmp_path, pairs
):
    result_df = replace_result(pairs(("a", 1), ("b", 2)), str(tmp_path), ["part"])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_result(
            result_df.withColumn("n", F.expr("1 div (n - 1)")), str(tmp_path), ["part"]
        )
    assert values(spark.read.parquet(str(tmp_path)), "n") == [1, 2]
    replace_result(result_df.filter("n = 2"), str(tmp_path), ["part"])
    assert values(spark.read.parquet(str(tmp_path))) == [(2, "b")]
    assert replace_result(pairs(), str(tmp_path), ["part"]).isEmpty()


def test_replace_result_does_not_overwrite_unrelated_files(spark, tmp_path, pairs):
    write_parquet_file(tmp_path, PAIR_SCHEMA, [{"part": "a", "n": 1}])
    with pytest.raises(FileExistsError, match="not the result"):
        replace_result(pairs(("b", 2)), str(tmp_path))
    assert values(spark.read.parquet(str(tmp_path))) == [("a", 1)]


def test_saved_position_uses_latest_commit_for_connector(spark, tmp_path):
    offsets_path = str(tmp_path / "offsets")
    assert saved_position(spark, offsets_path, "mine") is None
    save_position(spark, offsets_path, "mine", LogPosition("binlog.000009", 9))
    save_position(spark, offsets_path, "mine", LogPosition("binlog.000002", 2**40, 1))
    save_position(spark, offsets_path, "Mine", LogPosition("binlog.000003", 3))
    assert saved_position(spark, offsets_path, "mine") == ("binlog.000002", 2**40, 1)
    write_parquet_file(
        offsets_path, OFFSETS, [{"commit_no": 9, "connector": "mine", "log_pos": 4}]
    )
    assert saved_position(spark, offsets_path, "mine") is None


def test_materialize_writes_to_shared_folder(spark):
    (file_path,) = materialize(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert shared_folder(spark).removeprefix("file:") in file_path


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize_with_cleanup(
        lambda: materialize(spark.range(1), "step"), "outside"
    )
    with scratch_scope():
        scoped_file = Path(
            materialize(outer_df, "inside").inputFiles()[0].removeprefix("file:")
        )
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_reader_loads_latest_commit(spark, tmp_path, table, pairs):
    for n in range(6):
        table.append(pairs(), notes={"n": n})
        assert StoredTable(spark, str(tmp_path)).notes == {"n": n}


def test_jdbc_read_partitions_by_range_and_maps_column_names(spark, monkeypatch):
    load_calls = []

    def fake_load(_table, _spark, **read_options):
        load_calls.append(read_options)
        return spark.sql(
            "SELECT 3, 9"
            if "query" in read_options
            else "SELECT 3 AS id, 'x' AS theirs"
        )

    monkeypatch.setattr(JdbcTable, "_load", fake_load)
    # The URL and password are dummy values for this test.
    options = {"password": "made-up"}
    source = JdbcTable(
        "jdbc:example:", "log", source_names={"ours": "theirs"}, options=options
    )
    df = read_table(spark, source, StructType.fromDDL("id bigint, ours string"))
    assert (df.dtypes, values(df)) == (
        [("id", "bigint"), ("ours", "string")],
        [(3, "x")],
    )
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "3",
        "upperBound": "9",
        "numPartitions": "16",
    }
    assert load_calls[-1] == {"dbtable": "log", **partition_options}
    assert "made-up" not in repr(source) + repr(
        KafkaTopics("example:9092", options=options)
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    record = (
        "t",
        1,
        2,
        bytearray("é".encode()),
        None,
        DST_GAP_TIME.replace(tzinfo=timezone.utc),
    )
    kafka_schema = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
    messages_df = from_kafka_records(spark.createDataFrame([record], kafka_schema))
    assert messages_df.schema.toNullable() == MESSAGES
    assert values(messages_df) == [
        ("t", 1, 2, "é", None, datetime(2024, 3, 10, 2, 30, 7))
    ]


@pytest.mark.parametrize(
    ("columns", "key", "complaint"),
    [
        ("a int", (), "primary key"),
        ("a int", ("b",), "no columns"),
        ("op int", ("op",), "Rename"),
    ],
)
def test_invalid_table_spec_raises(spark, columns, key, complaint):
    with pytest.raises(ValueError, match=complaint):
        TableSpec("shop", "things", StructType.fromDDL(columns), key)
