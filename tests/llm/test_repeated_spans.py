"""Test suffix arrays and repeated-span removal against brute-force references."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.repeated_spans import remove_repeated_spans
from rowtide.llm.suffix_array import (
    permuted_lcp_array,
    suffix_array,
    to_terminated_symbols,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    nulls_last_key,
    edge_case_rows,
    random_text,
)

BYTE_FRAGMENTS = st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 5])
REPETITIVE_FRAGMENTS = st.lists(BYTE_FRAGMENTS, max_size=60)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.binary(max_size=300) | REPETITIVE_FRAGMENTS.map(b"".join))
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    symbols = to_terminated_symbols(np.frombuffer(text, np.uint8))
    order = suffix_array(symbols)
    assert order.tolist() == sorted(range(len(symbols)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(order, order[1:])
    ]
    assert permuted_lcp_array(symbols, order)[order].tolist() == [0, *expected_lcp]


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(texts, key=lambda row: nulls_last_key(row[0])):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + length], doc_id)
                != doc_id
            ):
                mask[start : start + length] = b"\1" * length
        runs = (
            list(run)
            for removed, run in groupby(range(len(text)), mask.__getitem__)
            if removed
        )
        retained = bytes(byte for byte, removed in zip(text, mask) if not removed)
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained


def collect_span_removals(docs_df, **settings):
    rows = remove_repeated_spans(docs_df, **settings).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"length": 50},
        {"length": 50, "chunk_bytes": 40_000, "hot_count": 4},
        {"length": 13, "chunk_bytes": 90_000, "hot_count": 30},
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, settings):
    rng = random.Random(0)
    source = random_text(0, 400, "de")
    rows = [
        *edge_case_rows(),
        (500, "ab" * 3000),
        (501, "ba" * 40),
        (502, "a" * 999),
        (503, "a" * 50),
    ]
    for doc_id in rng.sample(range(200), 80):
        starts = rng.sample(range(len(source)), rng.randint(1, 4))
        rows.append(
            (
                doc_id,
                "".join(source[pos : pos + rng.randint(30, 200)] for pos in starts),
            )
        )
    rows += [(300 + n, random_text(1, 30)) for n in range(40)] + [
        (950, random_text(904, 30_000)[-500:])
    ]
    expected = sort_rows(brute_force(rows, settings["length"]))
    assert collect_span_removals(documents(spark, rows), **settings) == expected


def test_repeat_requires_full_window_in_one_earlier_document(spark):
    text = random_text(3, 40)[:150]
    rows = [(1, text[:49]), (2, text[49:100] * 2), (3, text[:99] + "!"), (4, text[:49])]
    spans = {
        doc_id: spans
        for doc_id, _, spans, _ in collect_span_removals(documents(spark, rows))
    }
    assert spans == {1: [], 2: [], 3: [(49, 99)], 4: []}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short")]])
def test_input_without_full_window_is_unchanged(spark, rows):
    assert collect_span_removals(documents(spark, rows)) == sort_rows(
        brute_force(rows, 50)
    )


def test_texts_are_shuffled_only_once(spark, data_root):
    result_df = remove_repeated_spans(
        spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1
