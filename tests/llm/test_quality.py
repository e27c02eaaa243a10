"""Test quality counts against brute force, and compression bands on synthetic low-quality text."""

import base64
import random
import re
from collections import Counter

from rowtide.llm.quality import score_quality
from tests.llm.corpus import documents, sort_rows, edge_case_rows, random_text

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def random_base64(size):
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_counts_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "b ",
        "é#\n",
        "\n",
        "\r\n",
        " \x0b",
        "a\xa0<",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + edge_case_rows()
    # The repeated-word ratio is exactly 20% in the first text and just above it in the second.
    rows += [
        (200 + n, f"a b c d e {random_text(n, 40 - n)} a b c d e") for n in range(2)
    ]
    actual = score_quality(documents(spark, rows)).select("doc_id", *COUNTS).collect()
    assert sort_rows(actual) == sort_rows(
        (n, *brute_force(text or "")) for n, text in rows
    )


def test_keeps_prose_of_any_length_and_rejects_low_quality_text(spark):
    bad_texts = {
        "too_short": None,
        "repeated_words": "buy now " * 50,
        "repetitive": " ".join(f"{'=' * 40}{n}" for n in range(100)),
        "incompressible": random_base64(3000),
        "odd_chunks": random_base64(3000)
        + " ".join(f"{'=' * 40}{n}" for n in range(100)),
    }
    good_texts = [random_text(count, count) for count in (10, 30, 100, 1000, 30_000)]
    docs_df = documents(
        spark,
        enumerate(
            [
                *bad_texts.values(),
                *good_texts,
                random_text(1, 3000) + random_base64(1500),
            ]
        ),
    )
    actual = score_quality(docs_df).orderBy("doc_id").select("reason", "kept").collect()
    assert list(map(tuple, actual)) == [
        *((reason, False) for reason in bad_texts),
        *[(None, True)] * 6,
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []
