"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from rowtide.llm import near_duplicates, order_minhash
from rowtide.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    random_words,
)


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for j, other in enumerate(right):
            row.append(
                prev_row[j] + 1 if item == other else max(prev_row[j + 1], row[-1])
            )
    return row[-1]


def brute_force(rows):
    """Map each document ID to its cluster. Texts must have at least five plain words."""
    shingles = {
        n: list(zip(*(text.split()[offset:] for offset in range(5))))
        for n, text in rows
    }
    clusters = {doc_id: doc_id for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        threshold = 4 * max(len(left), len(right))
        overlap = (Counter(left) & Counter(right)).total()
        if 5 * overlap >= threshold and 5 * lcs_length(left, right) >= threshold:
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                n: low if label == high else label for n, label in clusters.items()
            }
    return clusters


def apply_random_edits(original, seed, num_edits):
    rng, edited = random.Random(seed), list(original)
    for edit in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = [f"new{seed}x{edit}"] * rng.randint(
            0, 1
        )
    return edited


def test_banded_alignment_is_exact_across_strips(monkeypatch):
    monkeypatch.setattr(order_minhash, "STRIP_ROWS", 4)
    rng = np.random.default_rng(0)
    for _ in range(300):
        left, right = (
            rng.integers(0, 6, rng.integers(1, 40), np.uint64) for _ in range(2)
        )
        max_length = lcs_length(left.tolist(), right.tolist())
        assert order_minhash.has_common_subsequence(left, right, max_length)
        assert not order_minhash.has_common_subsequence(left, right, max_length + 1)


def test_signatures_are_sensitive_to_order_and_repetition():
    def similarity(left, right):
        sketch = SimilarityConfig(signatures=400).sketch
        return (
            sketch(" ".join(left).encode()) == sketch(" ".join(right).encode())
        ).mean()

    parts = [random_text(seed, 200) for seed in range(8)]
    assert similarity(parts, [*parts, "a few more words"]) > 0.9
    assert similarity(parts, parts[::-1]) < 0.1
    assert similarity(parts[:1], parts[:1] * 4) < 0.1


@pytest.mark.parametrize("tile_shingles", [near_duplicates.TILE_SHINGLES, 100])
def test_clusters_match_brute_force(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", tile_shingles)
    texts = [random_text(seed, 80) for seed in range(10)]
    edited_words = random_words(20, 100)
    for step in range(8):
        texts.append(
            " ".join(edited_words := apply_random_edits(edited_words, step, 3))
        )
    # Variants above and below the similarity threshold; the original is not in the corpus.
    texts += [
        " ".join(apply_random_edits(random_words(21, 100), seed, 1 + seed % 6))
        for seed in range(100, 140)
    ]
    # Near-duplicate pairs that all share a long common prefix.
    texts += [
        f"{random_text(22, 70)} {random_text(30 + n // 2, 30)} end{n}"
        for n in range(30)
    ]
    texts += [
        f"{random_text(23, 50)} {random_text(24, 50)}",
        f"{random_text(24, 50)} {random_text(23, 50)}",
    ]
    rows = list(zip(random.Random(0).sample(range(1000), 200), texts + [texts[0]] * 40))
    expected = brute_force(rows)
    sizes = Counter(expected.values())
    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        (n, c, sizes[c], n == c) for n, c in expected.items()
    )


@pytest.fixture(scope="module")
def awkward(spark):
    long_variant = " ".join(apply_random_edits(random_words(904, 30_000), 0, 300))
    at_threshold = [" ".join(random_words(5, count)) for count in (54, 44)]
    below_threshold = [" ".join(random_words(6, count)) for count in (54, 43)]
    extra_texts = [
        long_variant,
        "Two words",
        "two, WORDS!",
        "two",
        "???",
        *at_threshold,
        *below_threshold,
    ]
    return documents(spark, [*edge_case_rows(), *enumerate(extra_texts, 910)])


def test_clusters_edge_case_rows(awkward):
    min_id = -(2**63)
    duplicate_to_cluster = {
        902: 901,
        903: 901,
        910: 904,
        912: 911,
        916: 915,
        2**63 - 2: min_id,
    }
    canonical_ids = [min_id, 901, 904, 905, 906, 906, 906, 911, 913, 914, 915, 917, 918]
    expected = [
        *((n, c, False) for n, c in duplicate_to_cluster.items()),
        *((n, n, True) for n in canonical_ids),
    ]
    actual = find_near_duplicates(awkward).drop("class_size").collect()
    assert sort_rows(actual) == sort_rows(
        [*expected, (None, 906, False), (None, 901, False)]
    )


def test_keeps_exactly_one_row_per_cluster(awkward, as_if_huge):
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    expected_ids = [-(2**63), 901, 904, 905, 906, 906, 911, 913, 914, 915, 917, 918]
    assert sorted(row["doc_id"] for row in deduplicated_df.collect()) == expected_ids


def test_finds_near_duplicates_of_heavily_duplicated_and_null_id_documents(spark):
    exact_copies = [
        *((n, random_text(1, 100)) for n in range(10, 210)),
        *[(None, random_text(2, 100))] * 2,
    ]
    variants = [
        (300, f"{random_text(1, 100)} more"),
        (301, f"{random_text(2, 100)} more"),
    ]
    actual = find_near_duplicates(
        documents(spark, [*exact_copies, *variants])
    ).collect()
    first_cluster = [(n, 10, 201, n == 10) for n in (*range(10, 210), 300)]
    second_cluster = [(301, 301, 3, True), *[(None, 301, 3, False)] * 2]
    assert sort_rows(actual) == sort_rows([*first_cluster, *second_cluster])


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
