"""Tests for the CLI that runs the corpus plans."""

from rowtide.llm import __main__ as command


def test_runs_plan_and_writes_output(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda name: spark)
    command.main(
        ["quality", f"--data-dir={data_root / 'sf0.001'}", f"--target={tmp_path}"]
    )
    documents = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    assert spark.read.parquet(str(tmp_path)).count() == documents.count()
