"""Test the command-line interface."""

import json

import pytest

from rowtide import cli
from rowtide.sources.stored import StoredTable
from rowtide.sources.topics import KafkaTopics
from tests.support import DST_GAP_TIME, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def test_default_plan_is_event_summary(data_root, capsys):
    cli.main(["run", "--data-dir", str(data_root / "sf0.001")])
    assert "add_to_cart" in capsys.readouterr().out


def test_unknown_plan_error_lists_available_plans():
    with pytest.raises(SystemExit, match="replay_event_summary"):
        cli.main(["run", "--data-dir", "anywhere", "--plan", "nonsense"])


def test_captures_and_replicates_table_from_custom_spec(spark, tmp_path):
    schema = "code string, stock int"
    spec = {"database": "depot", "name": "shelves", "schema": schema, "key": ["code"]}
    (tmp_path / "spec").write_text(json.dumps(spec))
    spark.createDataFrame([("a", 1), ("b", None)], schema).write.parquet(
        str(tmp_path / "source")
    )

    def run_cli(command, *path_options):
        path_args = (f"--{name}={tmp_path / name}" for name in path_options)
        cli.main(
            [
                *command.split(),
                *path_args,
                f"--table={tmp_path / 'spec'}",
                "--prefix=eu",
            ]
        )

    run_cli("publish-snapshot --at binlog.000007:120", "source", "topics", "offsets")
    run_cli(
        "replicate-stream --available-now",
        "topics",
        "checkpoint",
        "target",
        "quarantine",
    )
    replica_df = StoredTable(spark, str(tmp_path / "target")).read()
    assert values(replica_df, "code", "stock", "log_pos") == [
        ("a", 1, 120),
        ("b", None, 120),
    ]


def test_rerun_retires_previous_output_folders(spark, data_root, tmp_path, capsys):
    catalog = data_root / "sf0.001/product_catalog.parquet"
    target = f"--target={tmp_path}"
    for row_count in (5, 3):
        options = [
            f"--catalog={catalog}",
            f"--row-count={row_count}",
            "--start=2024-03-10 02:30:07",
        ]
        cli.main(["generate-load", target, *options])
    cli.main(["compact-table", target])
    event_times = values(spark.read.parquet(str(tmp_path)), "event_time")
    assert (len(event_times), event_times[0]) == (3, DST_GAP_TIME)
    capsys.readouterr()
    cli.main(["list-retired-folders", target])
    (retired_path,) = capsys.readouterr().out.split()
    assert spark.read.parquet(retired_path).count() == 5


def test_loads_kafka_config_from_file(tmp_path):
    # The broker address is a placeholder.
    (tmp_path / "kafka.json").write_text('{"bootstrap_servers": "broker.example:9092"}')
    args = ["replay-event-summary", "--topics", f"@{tmp_path}/kafka.json"]
    assert cli.build_parser().parse_args(args).topics == KafkaTopics(
        "broker.example:9092"
    )
