"""Tests for the license scan, checking its filters against brute-force template matching."""

import random

import pytest

from rowtide.llm.license_templates import Template
from rowtide.llm.licenses import scan_licenses
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text


@pytest.mark.parametrize("percent", [60, 80, 100])
def test_filtered_scan_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(16)]

    def sample(n_words):
        return rng.choices(vocabulary, range(1, 17), k=n_words)

    notices = [sample(n) for n in (1, 3, 4, 5, 9, 20)]
    texts = [sample(3 * n) for n in range(40)]
    expected = set()
    for template_id, notice in enumerate(notices):
        stride = next(power for power in (1, 2, 4, 8, 16, 32) if power >= len(notice))
        for doc_id, text in enumerate(texts):
            for start in range(0, len(text), stride):
                overlap = len(set(notice) & set(text[start : start + 2 * stride]))
                if 100 * overlap >= percent * len(set(notice)):
                    expected.add(
                        (doc_id, template_id, start, overlap / len(set(notice)))
                    )
    templates = [Template("label", "family", " ".join(notice)) for notice in notices]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    rows = scan_licenses(docs, templates, threshold=percent / 100).collect()
    actual = {
        (row.doc_id, b.template, b.start, b.containment)
        for row in rows
        for b in row.blocks
    }
    assert actual == expected and len(expected) > 50


def test_labels_notices_with_best_matching_license(spark):
    notices = {
        "PERMISSION is hereby granted,\n * free of charge, to anyone obtaining a copy\n * of this"
        " software and its documentation files, to deal in it without restriction": [
            "mit"
        ],
        "Shared under CC BY-NC 4.0.": ["cc-by-nc"],
        "Shared under CC BY 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by",
        ],
        "Licensed under the Mozilla Public License, Version 2.0": ["mpl"],
        "Licensed under the Apache License, Version 2.0.": ["apache"],
        "She has a license to drive, and rights like all of us.": [],
    }
    texts = (
        f"{random_text(1, 21)} {notice} {random_text(2, 20)}" for notice in notices
    )
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(notices.values())
    assert 0.8 <= rows[0].score < 1 and (rows[1].score, rows[-1].score) == (1, 0)


def test_matches_every_phrase_occurrence_on_word_boundaries(spark):
    text = "MIT_License;mit\nLICENSE submit license mit licenseé GENERAL public-license mit"
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert (row.n_words, row.phrases) == (12, [("mit", 0), ("mit", 2), ("gpl", 8)])


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [*edge_case_rows(), (1, f"{random_text(1, 30_000)} Apache License")]
    actual = scan_licenses(documents(spark, rows)).select("doc_id", "phrases.word")
    expected = [*((doc_id, []) for doc_id, _ in edge_case_rows()), (1, [30_000])]
    assert sort_rows(actual.collect()) == sort_rows(expected)
    assert scan_licenses(documents(spark, [])).collect() == []
