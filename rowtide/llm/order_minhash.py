"""Order MinHash sketching and sequence alignment of word shingles.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
Unlike plain MinHash, it is sensitive to shingle frequency and order, so collisions reflect edit
similarity rather than just shared vocabulary.
"""

from functools import cache

import numpy as np
from xxhash import xxh32_intdigest

from rowtide.llm.ragged import GOLDEN_RATIO_64, indices_in_run, mix64

# Maximum number of permuted hashes held in memory at once.
HASHES_PER_BATCH = 1 << 22
# Number of alignment matrix rows packed into one bit vector.
STRIP_ROWS = 2048

# Maps every non-alphanumeric ASCII character to a space.
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def hash_words(text: bytes) -> np.ndarray:
    """Hash each lowercased word to 32 bits, dropping punctuation unless there is nothing else."""
    lowered = text.decode(errors="replace").lower().encode()
    words = lowered.translate(_PUNCTUATION_TO_SPACE).split() or lowered.split()
    return np.fromiter(map(xxh32_intdigest, words), "<u4", len(words))


def hash_shingles(word_hashes: np.ndarray, shingle_words: int) -> np.ndarray:
    """Hash each shingle of ``shingle_words`` words. A shorter or empty text is a single shingle."""
    width = min(shingle_words, len(word_hashes))
    shingles = np.ones(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + word_hashes[offset : offset + len(shingles)])
    return shingles


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make a text's shingles unique by hashing each repeat with its occurrence index."""
    sorted_shingles = np.sort(shingles)
    if not (sorted_shingles[1:] == sorted_shingles[:-1]).any():
        return shingles
    occurrences = np.empty_like(shingles)
    occurrences[shingles.argsort(kind="stable")] = indices_in_run(sorted_shingles)
    return np.where(occurrences == 0, shingles, mix64(mix64(shingles) + occurrences))


def sketch(shingles: np.ndarray, signatures: int, sample_size: int) -> np.ndarray:
    """For each permutation, hash the ``sample_size`` smallest labelled shingles in text order."""
    labelled = label_occurrences(shingles)
    high_bits = (labelled >> np.uint64(32)).astype(np.uint32)
    sample_indices = np.empty((signatures, min(sample_size, len(labelled))), np.intp)
    batch_size = max(1, HASHES_PER_BATCH // len(labelled))
    for start in range(0, signatures, batch_size):
        permuted = np.multiply.outer(
            _multipliers(signatures)[start : start + batch_size], high_bits
        )
        for column in sample_indices[start : start + batch_size].T:
            column[:] = permuted.argmin(axis=1)
            permuted[np.arange(len(permuted)), column] = 2**32 - 1
    sample_indices.sort(axis=1)
    hashes = np.arange(signatures, dtype=np.uint64) * GOLDEN_RATIO_64
    for indices in sample_indices.T:
        hashes = mix64(hashes + labelled[indices])
    return hashes.view(np.int64)


@cache
def _multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each defining a permutation of the 32-bit integers."""
    seeds = mix64(mix64(np.arange(1, count + 1, dtype=np.uint64)))
    return seeds.astype(np.uint32) | np.uint32(1)


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_length: int
) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length`` items.

    Such an alignment skips few items, so it stays in a band around the diagonal. The search starts
    with a narrow band and widens it until it is guaranteed to cover every qualifying alignment.
    """
    intersection = np.intersect1d(
        label_occurrences(first), label_occurrences(second), True
    )
    if len(intersection) < min_length:
        return False
    rows, columns = first.tolist(), second.tolist()
    max_band = max(len(rows), len(columns)) - min_length
    band = min(max_band, STRIP_ROWS)
    while _banded_lcs_length(rows, columns, band) < min_length:
        if band >= max_band:
            return False
        band = min(max_band, 4 * band)
    return True


def _banded_lcs_length(rows: list[int], columns: list[int], band: int) -> int:
    """Return a lower bound on the length of the longest common subsequence (LCS).

    The result is at least the length of the best alignment within ``band`` of the diagonal.

    Uses the bit-vector recurrence of Crochemore et al. (2001), one strip of rows at a time. A
    column's carry indicates whether the alignment grows at that column.
    """
    carries = [0] * len(columns)
    for start in range(0, len(rows), STRIP_ROWS):
        strip = rows[start : start + STRIP_ROWS]
        masks: dict[int, int] = {}
        for row, item in enumerate(strip):
            masks[item] = masks.get(item, 0) | 1 << row
        height = len(strip)
        state = all_ones = (1 << height) - 1
        for column in range(
            max(0, start - band), min(len(columns), start + height + band)
        ):
            matched = state & masks.get(columns[column], 0)
            total = state + matched + carries[column]
            carries[column] = total >> height
            state = (total | state ^ matched) & all_ones
    return sum(carries)
