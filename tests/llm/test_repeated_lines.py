"""Test sliding-window line deduplication against a brute-force reference."""

import random

import pytest

from rowtide.llm.repeated_lines import remove_repeated_lines
from tests.llm.corpus import documents, sort_rows, nulls_last_key, edge_case_rows


def brute_force(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last_key(row[0])):
        lines = text.split("\n") if text else []
        nonblank = [i for i, line in enumerate(lines) if line.encode().strip()]
        removed = set()
        for window in zip(nonblank, nonblank[1:], nonblank[2:]):
            content = tuple(lines[i].encode().strip() for i in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        retained = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        n_spans = sum(i - 1 not in removed for i in removed)
        results[doc_id, text] = (doc_id, len(lines), len(removed), n_spans, retained)
    return [results[row] for row in rows]


@pytest.mark.parametrize("huge", [False, True])
def test_removal_matches_brute_force(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(0)
    lines = [*"abcdefgh", "", " ", " a\r"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(60)]
    rows += [*rows[:5], (None, rows[7][1]), *((100 + n, "x\ny\nz") for n in range(40))]
    rows += [
        (200, "\n".join(str(n % 15_000) for n in range(20_000))),
        *edge_case_rows(),
    ]
    actual = remove_repeated_lines(documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows))


def test_merges_overlapping_windows_and_ignores_two_line_repeats(spark):
    rows = [(2, "new\na\nb\n\nc\nd\nown\nb\nc\nd"), (1, "a\nb\nc\nd"), (3, "a\nb\nown")]
    assert sort_rows(remove_repeated_lines(documents(spark, rows)).collect()) == [
        (1, 4, 0, 0, "a\nb\nc\nd"),
        (2, 10, 8, 2, "new\nown"),
        (3, 3, 0, 0, "a\nb\nown"),
    ]


def test_shared_window_is_kept_once_for_duplicate_doc_ids(spark):
    result_df = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nd"), (1, "a\nb\nc\ne")])
    )
    assert sorted(row["n_removed"] for row in result_df.collect()) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
