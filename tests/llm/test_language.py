"""Tests for language identification on held-out and edge-case texts."""

import numpy as np
import pytest

from rowtide.llm import plans
from rowtide.llm.language import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text

# One synthetic language is written in two scripts, and a few rows of the other are mislabelled.
LABELLED = [
    *((n, random_text(n, 60, "en"), "plain") for n in range(40)),
    *(
        (n, random_text(n, 60, "de" if n % 2 else "ru"), "two scripts")
        for n in range(40, 80)
    ),
    *((n, random_text(n, 60, "de"), "plain") for n in range(80, 82)),
    (90, "12345", "digits"),
    (91, None, "nothing"),
    (92, random_text(92, 60), None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED), sample_per_language=36)


def test_identifies_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions = plans.languages(spark, data_dir).join(
        plans.read(spark, data_dir), "doc_id"
    )
    predictions = predictions.toArrow().to_pandas()
    held_out = predictions[predictions["held_out"]]
    assert 0.25 < len(held_out) / len(predictions) < 0.4
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.97
    assert predictions["score"].between(0, 1).all()
    assert predictions["rejected"].mean() < 0.05


def test_multi_script_language_gets_centroid_per_script(spark, model):
    rows = [
        (n, random_text(500 + n, 300, script))
        for n, script in enumerate(("en", "de", "ru"))
    ]
    baseline_model = train_language_model(
        documents(spark, LABELLED), centroids_per_language=1
    )
    predictions, baseline = (
        sorted(identify_languages(documents(spark, rows), language_model).collect())
        for language_model in (model, baseline_model)
    )
    assert [row["lang_pred"] for row in predictions] == [
        "plain",
        "two scripts",
        "two scripts",
    ]
    assert not any(row["rejected"] for row in predictions)
    assert all(predictions[n]["score"] > baseline[n]["score"] + 0.15 for n in (1, 2))
    assert set(model.languages) == {"plain", "two scripts"}


def test_rejects_out_of_distribution_texts_but_keeps_short_texts(spark, model):
    texts = [
        "καλημέρα κόσμε " * 30,
        "xqj zzv kkq " * 30,
        "42 !",
        random_text(7, 3),
        random_text(8, 50).upper(),
    ]
    docs = documents(spark, enumerate(texts))
    actual = drop_unidentified(docs, model)
    assert (actual.columns, sorted(row["doc_id"] for row in actual.collect())) == (
        docs.columns,
        [3, 4],
    )


def test_classifies_edge_case_rows_by_text_only(spark, model):
    rows = [
        (doc_id, text, "two scripts")
        for doc_id, text in edge_case_rows()
        if doc_id != 905
    ]
    rows.append((1, f"{random_text(1, 300)} {random_text(2, 30_000, 'ru')}"))
    predictions = identify_languages(documents(spark, rows), model)
    result_by_has_text = {True: ("plain", False), False: ("und", True)}
    expected = [
        (n, *result_by_has_text[bool((text or "").strip())]) for n, text, _ in rows[:-1]
    ]
    expected.append((1, "two scripts", False))
    assert sort_rows(predictions.drop("score").collect()) == sort_rows(expected)


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = train_language_model(
        documents(spark, LABELLED[::-1], 1), sample_per_language=36
    )
    assert np.array_equal(retrained.centroids, model.centroids)


def test_empty_model_predicts_undetermined_and_keeps_alphabetic_text(spark):
    empty_model = train_language_model(documents(spark, []))
    predictions = identify_languages(
        documents(spark, [(1, "words"), (2, "")]), empty_model
    )
    assert sort_rows(predictions.collect()) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]
    assert identify_languages(documents(spark, []), empty_model).collect() == []
