"""Tests for benchmark contamination detection. All questions are synthetic."""

import random

import pytest
from pyspark.sql import DataFrameWriter

from rowtide.llm.decontaminate import (
    SEGMENT_WORDS,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    random_words,
)

QUESTION_TEMPLATE = "{} hands {} {} {} of flour, and {} bakes with {} {}. How much flour is left for {}?"
ORIGINAL = QUESTION_TEMPLATE.format("Tom", "Ann", "12", "kg", "Ann", "3.5", "kg", "Tom")
NUMERIC_TABLE_TEXT = "1 22 333 4 55 666 7 88 999 10 11 12"


def make_benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string").coalesce(1)


def test_reparameterised_match_requires_consistent_substitutions(spark):
    texts = {
        "verbatim": f"{random_text(1, 30)} {ORIGINAL} {random_text(2, 30)}",
        "other case": ORIGINAL.upper().replace(", ", " -\n"),
        "other values": QUESTION_TEMPLATE.format(
            "Bo", "Eve", "1,200", "cups", "Eve", "nine", "cups", "Bo"
        ),
        "roles mixed": QUESTION_TEMPLATE.format(
            "Bo", "Eve", "7", "cups", "Bo", "2", "cups", "Eve"
        ),
        "units mixed": QUESTION_TEMPLATE.format(
            "Bo", "Eve", "7", "cups", "Eve", "2", "miles", "Bo"
        ),
        "same table": f"see {NUMERIC_TABLE_TEXT}",
        "other table": NUMERIC_TABLE_TEXT.replace("5", "9"),
        "short item": "I asked: why is the sky so blue?",
        "tiny item": "yes or no, she said",
    }
    questions = (ORIGINAL, NUMERIC_TABLE_TEXT, "Why is the sky so blue", "yes or no")
    items = make_benchmark(spark, *enumerate(questions, 1))
    rows = find_contamination(
        documents(spark, enumerate(texts.values())), items
    ).collect()
    actual = {
        list(texts)[row.doc_id]: (
            row.item_ids,
            row.n_verbatim > 0,
            row.n_reparameterised > 0,
        )
        for row in rows
        if row.contaminated
    }
    assert len(rows) == len(texts)
    assert actual == {
        "verbatim": ([1], True, False),
        "other case": ([1], True, False),
        "other values": ([1], False, True),
        "same table": ([2], True, False),
        "short item": ([3], True, False),
    }


@pytest.mark.parametrize("huge", [False, True])
def test_verbatim_ngrams_match_brute_force_across_segments(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(0)
    items = [random_words(seed, 30) for seed in range(5)]
    texts = []
    for n in range(24):
        start = rng.randrange(15)
        passage = rng.choice(items)[start : start + 8 + n % 5]
        texts.append(
            random_words(100 + n, SEGMENT_WORDS - n)
            + passage
            + random_words(200 + n, n % 2 * 20)
        )

    def extract_ngrams(words):
        return set(zip(*(words[offset:] for offset in range(10))))

    expected = []
    for doc_id, text in enumerate(texts):
        counts = [len(extract_ngrams(text) & extract_ngrams(item)) for item in items]
        item_ids = [item_id for item_id, count in enumerate(counts) if count]
        expected.append((doc_id, any(counts), item_ids, sum(counts), 0))
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = find_contamination(
        docs, make_benchmark(spark, *enumerate(map(" ".join, items)))
    )
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_drops_edge_case_rows_by_text_without_python_udfs(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    suffix = " ".join(random_words(904, 30_000)[-10:])
    items = make_benchmark(
        spark,
        (1, None),
        (2, ""),
        (None, random_text(906, 15)),
        (3, suffix),
        (3, suffix),
    )
    docs = documents(spark, edge_case_rows())
    actual = drop_contaminated(docs, items)
    expected = [
        row
        for row in edge_case_rows()
        if row[0] != 904 and row[1] != random_text(906, 40)
    ]
    assert actual.columns == docs.columns
    assert sort_rows(actual.select("doc_id", "text").collect()) == sort_rows(expected)
    assert plans and not any(
        marker in plan for plan in plans for marker in ("Python", "InArrow")
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark(spark, (1, ORIGINAL))
        ).collect()
        == []
    )
    actual = find_contamination(
        documents(spark, [(1, ORIGINAL)]), make_benchmark(spark)
    )
    assert sort_rows(actual.collect()) == [(1, False, [], 0, 0)]
