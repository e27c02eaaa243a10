"""Split text into fragments so that identical byte windows get the same key.

A window's key is its minimizer: the smallest hash of its k-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually share a minimizer, and each such run of windows forms
one fragment. Every window of a document belongs to exactly one fragment.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rowtide.llm.ragged import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    pack,
    local_indices,
    mix64,
    is_run_start,
)

# Periodic text has one minimizer throughout, so runs are split after this many windows.
MAX_WINDOWS = 32
# Windows are hashed in batches of this size to fit in the CPU cache.
WINDOWS_PER_BATCH = 32_768

# Metadata shuffled with each fragment: its document id, its position in the source chunk of
# documents, its window count, and the low 32 bits of its key.
LABEL_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("place", "<i4"), ("windows", "u1"), ("key", "<u4")]
)


@dataclass(frozen=True)
class Fragments:
    """Runs of ``length``-byte windows in ``content``, with offsets ``starts`` and counts ``windows``."""

    content: np.ndarray
    length: int
    starts: np.ndarray
    windows: np.ndarray
    doc_ids: np.ndarray
    keys: np.ndarray

    def __getitem__(self, index: np.ndarray) -> Fragments:
        columns = ("starts", "windows", "doc_ids", "keys")
        return replace(self, **{name: getattr(self, name)[index] for name in columns})

    def sizes(self) -> np.ndarray:
        """Return the size of each fragment in bytes."""
        return self.windows + (self.length - 1)

    def spans(self) -> np.ndarray:
        """Return one row of (start, end) offsets per fragment."""
        return np.column_stack((self.starts, self.starts + self.sizes()))

    def concatenated(self) -> np.ndarray:
        """Return the concatenated bytes of all fragments."""
        max_size = MAX_WINDOWS + self.length - 1
        padded = np.concatenate((self.content, np.zeros(max_size, np.uint8)))
        rows = sliding_window_view(padded, max_size)[self.starts]
        return rows[np.arange(max_size) < self.sizes()[:, None]]

    def cut(self, max_windows: int) -> Fragments:
        """Split the fragments so that each has at most ``max_windows`` windows."""
        split_counts = -(-self.windows // max_windows)
        repeated = self[np.repeat(np.arange(len(split_counts)), split_counts)]
        offsets = local_indices(split_counts) * max_windows
        window_counts = np.minimum(repeated.windows - offsets, max_windows)
        return replace(
            repeated, starts=repeated.starts + offsets, windows=window_counts
        )

    def keyed_by_window(self) -> Fragments:
        """Return one fragment per window, keyed by a hash of all its bytes."""
        single_windows = self.cut(1)
        keys = np.zeros(len(single_windows.starts), np.uint64)
        for offset in [*range(0, self.length - 8, 8), self.length - 8]:
            keys = mix64(
                keys + _sliding_uint64(self.content)[single_windows.starts + offset]
            )
        return replace(single_windows, keys=mix64(keys))

    def without_copies(self) -> tuple[Fragments, Fragments]:
        """Return (originals, duplicates), where duplicates also occur in an earlier document."""
        texts = pack(self.concatenated(), lengths_to_offsets(self.sizes()))
        is_duplicate = is_duplicate_text(texts, self.doc_ids)
        return self[~is_duplicate], self[is_duplicate]


def is_duplicate_text(texts: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that also occur with a smaller document id."""
    group_ids = texts.dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids


def split_documents(
    content: np.ndarray, doc_offsets: np.ndarray, doc_ids: np.ndarray, length: int
) -> Fragments:
    """Split the documents in ``content``, delimited by ``doc_offsets``, into fragments."""
    num_windows = max(0, len(content) - length + 1)
    is_doc_start = np.zeros(len(content) + 1, bool)
    is_doc_start[doc_offsets] = True
    start_batches = [np.empty(0, np.int64)]
    key_batches = [np.empty(0, np.uint64)]
    prev_minimizer = None
    for offset in range(0, num_windows, WINDOWS_PER_BATCH):
        minimizers = _minimizers(
            content[offset : offset + WINDOWS_PER_BATCH + length - 1], length
        )
        is_start = is_run_start(minimizers)
        is_start[0], prev_minimizer = minimizers[0] != prev_minimizer, minimizers[-1]
        positions = np.flatnonzero(
            is_start | is_doc_start[offset : offset + len(minimizers)]
        )
        start_batches.append(positions + offset)
        key_batches.append(minimizers[positions])
    starts = np.concatenate(start_batches)
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, num_windows)[1:], doc_offsets[doc_indices + 1] - length + 1
    )
    # Minimizers are skewed toward small values, so rehash them before bucketing.
    keys = mix64(mix64(np.concatenate(key_batches)))
    runs = Fragments(
        content, length, starts, (ends - starts).clip(0), doc_ids[doc_indices], keys
    )
    return runs.cut(MAX_WINDOWS)


def _sliding_uint64(content: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(max(0, len(content) - 7), "<u8", content, strides=(1,))


def _minimizers(content: np.ndarray, length: int) -> np.ndarray:
    """Return each window's smallest k-gram hash, where k is about half the window length."""
    kgram_bytes = 8 * max(1, length // 16)
    block_hashes = mix64(_sliding_uint64(content))
    hashes = np.zeros(len(content) - kgram_bytes + 1, np.uint64)
    for offset in range(0, kgram_bytes, 8):
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    kgrams_covered = 1
    kgrams_per_window = length - kgram_bytes + 1
    while kgrams_covered < kgrams_per_window:
        step = min(kgrams_covered, kgrams_per_window - kgrams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        kgrams_covered += step
    return hashes
