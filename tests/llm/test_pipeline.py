"""Test the pipeline on a synthetic corpus with one injected case per stage."""

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from rowtide.llm.token_store import TokenStore
from rowtide.scratch import materialize
from tests.llm.corpus import documents, edge_case_rows, random_text

LEAKED_TEXT = random_text(700, 20)


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.sql("SELECT 1L AS item_id, ? AS text", [LEAKED_TEXT])
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    clean_rows = [(n, random_text(n, 100), "en", "abc"[n % 3]) for n in range(30)]
    injected_rows = [
        (40, "καλημέρα κόσμε " * 30),
        (41, random_text(1, 98)),
        (42, f"{random_text(42, 99)} {LEAKED_TEXT}"),
    ]
    edge_cases = [row for row in edge_case_rows(5000) if row[0] != 905]
    data_dir = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean_rows + injected_rows + edge_cases,
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results[name] = docs_df.collect()
    return results


@pytest.mark.parametrize(
    ("before", "after", "dropped"),
    [
        ("input", "language_id", [40, 901, 902, 903, None]),
        ("language_id", "near_dedup", [41, 906, None, 2**63 - 2]),
        ("near_dedup", "decontamination", [42]),
    ],
)
def test_each_filter_drops_expected_rows_and_preserves_others(
    stages, before, after, dropped
):
    input_counts = Counter(stages[before])
    output_counts = Counter(stages[after])
    assert not output_counts - input_counts
    assert Counter(
        row["doc_id"] for row in (input_counts - output_counts).elements()
    ) == Counter(dropped)


def test_source_mixing_upsamples_higher_weight_sources(stages):
    row_counts = Counter(stages["source_mixing"])
    assert (
        set(row_counts) <= set(stages["decontamination"])
        and max(row_counts.values()) == 2
    )
    assert [n for row, n in row_counts.items() if row["source"] == "a"] == [2] * 10


def test_every_mixed_row_is_stored(stages):
    stored = sorted(stages["token_ids"], key=lambda row: row["start"])
    assert [row["doc_id"] for row in stored] == sorted(
        r["doc_id"] for r in stages["source_mixing"]
    )
    expected_starts = accumulate((row["n_tokens"] for row in stored[:-1]), initial=0)
    assert [row["start"] for row in stored] == list(expected_starts)


def test_empty_input_writes_empty_store(spark, tmp_path):
    target = str(tmp_path / "tokens")
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, []), target).collect()
        == []
    )
    assert TokenStore(spark, target).index().collect() == []
