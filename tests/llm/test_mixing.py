"""Tests for source mixing: per-source targets, the schedule and the output documents."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.llm import mixing
from rowtide.llm.mixing import mix_sources, compute_source_targets
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text

BLOCK_WORDS = 16
SETTINGS = {
    "weights": (3, 1, 2),
    "total_share": 1.5,
    "max_epochs": 2,
    "block_words": BLOCK_WORDS,
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 80 + ["Z"] * 10 + ["é"] * 40 + [""] * 30
    base_rows = [
        (n, random_text(n, rng.randint(1, 90)), "en", source)
        for n, source in enumerate(sources)
    ]
    return [*base_rows, (500, "", "en", "wordless"), *edge_case_rows(2000)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), **SETTINGS)


@pytest.fixture(scope="module")
def shares(mix):
    return mix.shares().collect()


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 60, "c": 130, "d": 0}
    weights = {"a": 3, "b": 1, "c": 1, "d": 5}
    assert compute_source_targets(sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 120,
        "c": 160,
        "d": 0,
    }
    assert compute_source_targets(sizes, {"b": 1, "c": 3}, 0.5, 2) == {
        "a": 0,
        "b": 25,
        "c": 75,
        "d": 0,
    }
    assert compute_source_targets(sizes, weights, 9, 1) == sizes


def test_sources_meet_targets_within_max_epochs(rows, shares):
    sizes = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert sort_rows((row.doc_id, row.size) for row in shares) == sort_rows(sizes)
    sources = ["", "Z", "hot", "wordless", "é", None]
    totals = {
        source: sum(row.size for row in shares if row.source == source)
        for source in sources
    }
    targets = compute_source_targets(
        totals, dict(zip(sources, (3, 1, 2, 3, 1, 2))), 1.5, 2
    )
    sampled_words = Counter()
    for row in shares:
        assert (row.source_size, row.target) == (
            totals[row.source],
            float(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == {
        source: round(target) for source, target in targets.items()
    }


def test_every_schedule_prefix_approximates_source_weights(mix):
    slot_sizes, slot_sources = Counter(), {}
    for chunk in mix.schedule().orderBy("slot", "place").collect():
        assert chunk.place == slot_sizes[chunk.slot]
        assert slot_sources.setdefault(chunk.slot, chunk.source) == chunk.source
        slot_sizes[chunk.slot] += chunk.n_words
    totals = Counter(slot_sources.values())
    seen = Counter()
    assert sum(size != BLOCK_WORDS for size in slot_sizes.values()) <= len(totals)
    for count, source in enumerate(slot_sources.values(), 1):
        seen[source] += 1
        assert all(
            abs(seen[s] - count * total / len(slot_sources)) < 4
            for s, total in totals.items()
        )


def test_repeats_whole_documents_in_proportion_to_sampled_words(spark, mix, shares):
    expected = Counter()
    for row in shares:
        expected[row.doc_id, row.size] += int(row.taken / max(row.size, 1) + 0.5)
    mixed = mix.documents()
    assert mixed.columns == documents(spark, []).columns
    assert (
        Counter((r.doc_id, len(r.text.encode().split())) for r in mixed.collect())
        == +expected
    )


def test_duplicate_documents_preserve_passthrough_columns(spark):
    docs = documents(
        spark, [(1, "same words", language, "web") for language in ("de", "en")]
    )
    mixed = mix_sources(docs, (1,), total_share=2, max_epochs=2).documents()
    assert Counter(row.lang for row in mixed.collect()) == {"de": 2, "en": 2}


def test_distributes_hot_row_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "LOT_COPIES", 7)
    row = {
        "doc_id": F.lit(None).cast("long"),
        "text": F.lit("same words"),
        "source": F.lit("web"),
    }
    docs = spark.range(1000).withColumns(row).drop("id")
    mixed = mix_sources(docs, (1,), total_share=0.9).documents()
    partition_sizes = Counter(mixed.select(F.spark_partition_id()).collect())
    assert partition_sizes.total() == 900
    assert max(partition_sizes.values()) < 400


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, rows, shares):
    def run_mix(seed):
        docs = documents(spark, rows[::-1], partitions=1)
        return sort_rows(mix_sources(docs, **SETTINGS, seed=seed).shares().collect())

    assert run_mix(0) == sort_rows(shares) != run_mix(1)


@pytest.mark.parametrize("wordless", [[], [(1, None)]])
def test_input_without_words_produces_empty_mix(spark, wordless):
    empty_mix = mix_sources(documents(spark, wordless), **SETTINGS)
    assert sort_rows(empty_mix.shares().collect()) == [(1, 0, 0, 0.0, 0, None)] * len(
        wordless
    )
    assert empty_mix.documents().collect() == []
