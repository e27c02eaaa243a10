"""Document quality filtering based on repetition counts and compression ratios.

Prose of a given length has a predictable compression ratio. Text that compresses much better is
repetitive; text that compresses much worse is noise, such as encoded binary data. Short texts
compress worse than long ones, so the thresholds depend on length. Chunks are also checked, because
a repetitive half and a noisy half can average out to a normal overall ratio.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import islice

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.documents import doc_id, text_bytes
from rowtide.llm.workers import batched_udf

SYMBOL_CHARACTERS = b"#*$%&|<>"
WINDOW_WORDS = 5
COMPRESSION_LEVEL = 3
# Each band is (length in bytes, min ratio, max ratio), for the ratio of compressed to uncompressed
# size. Intermediate lengths are interpolated. These bands suit alphabetic scripts; logographic
# scripts need higher limits.
PROSE_COMPRESSION_BANDS = (
    (64, 0.55, 1.20),
    (128, 0.45, 1.10),
    (256, 0.38, 0.90),
    (512, 0.32, 0.80),
    (1024, 0.27, 0.73),
    (4096, 0.21, 0.66),
    (16384, 0.17, 0.62),
    (65536, 0.14, 0.60),
)

_NOT_WORD_CHARACTERS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    compression_ratio double, band int, n_chunks long, n_repetitive_chunks long,
    n_incompressible_chunks long"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag over each full text, without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters in ``SYMBOL_CHARACTERS``, ``n_dup_lines`` the non-blank lines that duplicate an
    earlier one, and ``n_repeat_words`` the words in five-word windows that occur more than once.
    ``base_failed`` flags too few words or too many repeated words. ``reason`` is the first rule
    that failed: ``too_short``, ``repeated_words``, ``repetitive``, ``incompressible`` or
    ``odd_chunks``.

    Null and empty texts have zero counts and a null ratio, and fail as too short. Texts shorter
    than the first band skip the ratio check, and texts longer than the last band use that band.
    Rows are scored independently, so null and duplicate ids pass through. Empty input returns no
    rows. Other columns are ignored.
    """
    metrics_udf = batched_udf(
        docs.sparkSession, partial(_compute_metrics, rules), _METRICS_SCHEMA
    )
    metrics = docs.select(doc_id(), metrics_udf(text_bytes()).alias("measures"))
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    num_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("band") < 0, "repetitive")
        .when(F.col("band") > 0, "incompressible")
        .when(
            num_outlier_chunks > rules.max_odd_chunk_share * F.col("n_chunks"),
            "odd_chunks",
        )
    )
    result_columns = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return (
        metrics.select("doc_id", "measures.*").withColumns(result_columns).drop("band")
    )


def _compute_metrics(rules: QualityRules, text: bytes) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratio = _compression_ratio(text) if text else None
    chunk_counts = Counter(
        _compare_to_band(rules.bands, len(chunk), _compression_ratio(chunk))
        for chunk in _chunks(text, rules.chunk_bytes)
    )
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, SYMBOL_CHARACTERS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        ratio,
        _compare_to_band(rules.bands, len(text), ratio),
        chunk_counts.total(),
        chunk_counts[-1],
        chunk_counts[1],
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_ngrams() -> Iterator[tuple]:
        return zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS)))

    counts = Counter(iter_ngrams())
    if len(counts) >= len(words) - WINDOW_WORDS + 1:
        return 0
    starts = np.flatnonzero([counts[ngram] > 1 for ngram in iter_ngrams()])
    return int(np.diff(starts).clip(max=WINDOW_WORDS).sum()) + WINDOW_WORDS


def _chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Split a text into chunks of exactly ``size`` bytes. The last may overlap the previous one."""
    if len(text) >= size:
        for start in range(0, len(text), size):
            start = min(start, len(text) - size)
            yield text[start : start + size]


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, write_content_size=False)


def _compression_ratio(text: bytes) -> float:
    return len(_compressor().compress(text)) / len(text)


def _compare_to_band(bands: tuple, length: int, ratio: float | None) -> int:
    """Return -1 if ``ratio`` is below the band for ``length``, 1 if above, and 0 if within it.

    Also returns 0 if no band applies.
    """
    if length < bands[0][0]:
        return 0
    lengths, min_ratios, max_ratios = zip(*bands)
    low, high = (
        np.interp(length, lengths, limits) for limits in (min_ratios, max_ratios)
    )
    return int(ratio > high) - int(ratio < low)
