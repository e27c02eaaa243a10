"""Test the plans' derived columns against pure Python references on sample tables."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from rowtide.llm import plans
from rowtide.llm.license_templates import PHRASES
from tests.llm.corpus import sort_rows
from tests.llm.test_repeated_spans import brute_force


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_repeated_spans_digests_match_brute_force(spark, folder, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(texts, 50)
    ]
    assert sort_rows(plans.repeated_spans(spark, folder).collect()) == sort_rows(
        expected
    )
    assert any(n_spans > 1 for *_, n_spans, _ in expected)


def test_license_positions_and_labels_match_brute_force(spark, folder, texts):
    expected = []
    for doc_id, text in texts:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = [
            (pos, label)
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        positions = [pos for pos, _ in matches]
        bounds = (min(positions, default=None), max(positions, default=None))
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append((doc_id, len(words), len(matches), *bounds, labels))
    rows = plans.licenses(spark, folder).collect()
    assert sort_rows(row[:6] for row in rows) == sort_rows(expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert any(row.n_base for row in rows)


def test_source_mix_samples_150_percent_of_corpus_word_count(spark, folder, texts):
    rows = plans.source_mix(spark, folder).collect()
    targets = {row.source: row.target for row in rows}
    total_words = sum(len(text.encode().split()) for _, text in texts)
    assert sum(targets.values()) == pytest.approx(1.5 * total_words)
    assert sum(row.taken for row in rows) == sum(map(round, targets.values()))
