"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, and arbitrary partitioning would
miss duplicates across partitions. Sharding by content puts identical windows in the same shard:

1. Hash-partition documents into chunks. Split each chunk into fragments and emit their keys.
2. Count keys across the corpus. Fragments whose key occurs in only one document are not shuffled.
3. Shuffle the remaining fragments by key. Each chunk is deduplicated locally first, so even a
   passage found in a third of all documents is shuffled only once per chunk. Fragments with a hot
   key are split and re-keyed by window to avoid skewed shards.
4. Build a suffix array per shard. Suffixes whose common prefix covers a full window are adjacent,
   and all but those of the earliest document are sent back to their chunks as duplicate spans.
5. Remove the spans from the documents in each chunk.

Hashes are used only for partitioning: bytes are compared before removal, so the result is exact.
Documents are shuffled once; all other rows are packed arrays for one (chunk, bucket) pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.documents import doc_id, text_bytes
from rowtide.llm.fragments import (
    LABEL_DTYPE,
    Fragments,
    split_documents,
    is_duplicate_text,
)
from rowtide.llm.ragged import (
    lengths_to_offsets,
    pack,
    local_indices,
    find_runs,
    unpack,
)
from rowtide.llm.suffix_array import (
    permuted_lcp_array,
    suffix_array,
    to_terminated_symbols,
)
from rowtide.session import shuffle_partitions
from rowtide.shipping import ship_library

# Use all shuffle partitions only if chunks would still be at least this large.
MIN_CHUNK_BYTES = 512 * 1024
# Approximate input size of one suffix array.
SHARD_BYTES = 1024 * 1024

_UNIQUE, _SHARED, _HOT = 0, 1, 2
_NO_DOCUMENT = np.iinfo(np.int64).max
_KEYS_SCHEMA = (
    "bucket int, chunk int, fingerprints binary, counts binary, in_several binary"
)
_VERDICTS_SCHEMA = "chunk int, bucket int, verdicts binary"
_FRAGMENTS_SCHEMA = (
    "bucket int, chunk int, content binary, labels binary, settled binary"
)
_SPANS_SCHEMA = "chunk int, spans binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 50,
    chunk_bytes: int = 8 * 1024 * 1024,
    hot_count: int = 20_000,
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte
    offsets, end exclusive), the ``kept`` bytes, and their decoded ``text``, in which a partially
    removed character becomes U+FFFD. Duplicates are detected on the original input and never cross
    document boundaries. ``chunk_bytes`` is the amount of text a task holds at once, and
    ``hot_count`` is the frequency at which a key is treated as hot; neither affects the result.

    Null text is treated as empty, and text shorter than ``length`` is kept. A very long text stays
    in one chunk, but its fragments are distributed across all shards. Rows with the same id are not
    deduplicated against each other, and a null id is treated as the largest. Empty input returns no
    rows. Other columns are ignored.
    """
    if length < 8 or not 2 <= hot_count < 2**16:
        raise ValueError(
            "length must be at least 8, and hot_count between 2 and 65,535"
        )
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_tasks = min(shuffle_partitions(spark), total_bytes // MIN_CHUNK_BYTES)
    num_chunks = max(num_tasks, ceil(total_bytes / chunk_bytes))
    steps = _SpanDedupSteps(length, num_chunks, hot_count)

    chunk_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_chunks)).cast("int")
    by_chunk = texts.withColumn("chunk", chunk_id).groupBy("chunk")
    # Wrap the methods in lambdas: Spark uses the parameter count to decide which arguments to pass.
    keys = by_chunk.applyInArrow(lambda table: steps.report_keys(table), _KEYS_SCHEMA)
    key_classes = keys.groupBy("bucket").applyInArrow(
        lambda table: steps.count_keys(table), _VERDICTS_SCHEMA
    )
    shared = by_chunk.cogroup(key_classes.groupBy("chunk")).applyInArrow(
        lambda table, classes: steps.send_shared(table, classes), _FRAGMENTS_SCHEMA
    )
    spans = shared.groupBy("bucket").applyInArrow(
        lambda table: steps.find_repeats(table), _SPANS_SCHEMA
    )
    result = by_chunk.cogroup(spans.groupBy("chunk")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


@dataclass(frozen=True)
class _SpanDedupSteps:
    """Executor-side deduplication steps, each applied to one chunk or one bucket."""

    length: int
    buckets: int
    hot_count: int

    def report_keys(self, chunk: pa.Table) -> pa.Table:
        """Emit the chunk's key counts per bucket, flagging keys found in multiple documents."""
        fragments = self._fragments(chunk)
        keys, group_ids, counts = np.unique(
            fragments.keys, return_inverse=True, return_counts=True
        )
        buckets, offsets = find_runs(self._bucket_of(keys))
        return pa.table(
            {
                "bucket": buckets,
                "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
                "fingerprints": pack(keys.astype(np.uint32), offsets),
                "counts": pack(
                    counts.clip(max=self.hot_count).astype(np.uint16), offsets
                ),
                "in_several": pack(
                    _in_multiple_documents(group_ids, fragments.doc_ids), offsets
                ),
            }
        )

    def count_keys(self, key_stats: pa.Table) -> pa.Table:
        """Aggregate the per-chunk counts and classify each key as unique, shared or hot."""
        fingerprints, offsets = unpack(key_stats["fingerprints"], np.uint32)
        group_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
        totals = np.bincount(group_ids, unpack(key_stats["counts"], np.uint16)[0])
        is_unique = (
            np.bincount(group_ids, 1 + unpack(key_stats["in_several"], bool)[0]) == 1
        )
        key_classes = np.select(
            [is_unique, totals < self.hot_count], [_UNIQUE, _SHARED], _HOT
        )
        packed_classes = pack(key_classes.astype(np.uint8)[group_ids], offsets)
        return key_stats.select(["chunk", "bucket"]).append_column(
            "verdicts", packed_classes
        )

    def send_shared(self, chunk: pa.Table, key_classes: pa.Table) -> pa.Table:
        """Route fragments that may contain duplicates to their buckets."""
        fragments = self._fragments(chunk)
        key_indices = np.unique(fragments.keys, return_inverse=True)[1]
        fragment_classes = unpack(key_classes.sort_by("bucket")["verdicts"], np.uint8)[
            0
        ][key_indices]
        shared, shared_duplicates = fragments[
            fragment_classes == _SHARED
        ].without_copies()
        hot, hot_duplicates = fragments[fragment_classes == _HOT].without_copies()
        packed_tables = [self._parcels(chunk, shared, shared_duplicates)]
        for windows, duplicates in _batch_hot_fragments(hot, hot_duplicates):
            packed_tables.append(self._parcels(chunk, windows, duplicates))
        return pa.concat_tables(packed_tables)

    def find_repeats(self, bucket_rows: pa.Table) -> pa.Table:
        """Return, for each source chunk, the spans that also occur in an earlier document."""
        labels, label_offsets = unpack(bucket_rows["labels"], LABEL_DTYPE)
        sizes = labels["windows"].astype(np.int64) + (self.length - 1)
        texts = pack(
            unpack(bucket_rows["content"], np.uint8)[0], lengths_to_offsets(sizes)
        )
        fragment_indices, starts, ends = _find_repeated_runs(texts, labels, self.length)
        order = fragment_indices.argsort(kind="stable")
        spans = (
            np.column_stack((starts, ends + (self.length - 1)))
            + labels["place"][fragment_indices, None]
        )
        packed_spans = pack(
            spans[order].astype(np.int32).ravel(),
            2 * np.searchsorted(fragment_indices[order], label_offsets),
        )
        span_columns = (packed_spans, bucket_rows["settled"])
        return pa.concat_tables(
            pa.table({"chunk": bucket_rows["chunk"], "spans": spans})
            for spans in span_columns
        )

    def _fragments(self, chunk: pa.Table) -> Fragments:
        chunk = _sort_chunk(chunk)
        doc_ids = chunk["doc_id"].fill_null(_NO_DOCUMENT).to_numpy()
        return split_documents(*unpack(chunk["text"], np.uint8), doc_ids, self.length)

    def _bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Assign buckets by the high 32 bits of each key, so sorted keys map to sorted buckets."""
        return ((keys >> 32) * self.buckets >> 32).astype(np.int32)

    def _parcels(
        self, chunk: pa.Table, fragments: Fragments, duplicates: Fragments
    ) -> pa.Table:
        """Pack one row per bucket. Spans of ``duplicates`` are already resolved and pass through."""
        fragments = fragments[fragments.keys.argsort()]
        duplicates = duplicates[duplicates.keys.argsort()]
        fragment_buckets = self._bucket_of(fragments.keys)
        dup_buckets = self._bucket_of(duplicates.keys)
        buckets = np.union1d(fragment_buckets, dup_buckets)
        edges = np.append(buckets, self.buckets)
        offsets = np.searchsorted(fragment_buckets, edges)
        dup_offsets = np.searchsorted(dup_buckets, edges)
        label_fields = (
            fragments.doc_ids,
            fragments.starts,
            fragments.windows,
            fragments.keys,
        )
        return pa.table(
            {
                "bucket": buckets,
                "chunk": pa.repeat(chunk["chunk"][0], len(buckets)),
                "content": pack(
                    fragments.concatenated(),
                    lengths_to_offsets(fragments.sizes())[offsets],
                ),
                "labels": pack(np.rec.fromarrays(label_fields, LABEL_DTYPE), offsets),
                "settled": pack(
                    duplicates.spans().astype(np.int32).ravel(), 2 * dup_offsets
                ),
            }
        )


def _batch_hot_fragments(
    hot: Fragments, duplicates: Fragments
) -> Iterator[tuple[Fragments, Fragments]]:
    """Split hot fragments into single windows and their duplicates, batched to limit memory use."""
    yield hot[:0], duplicates
    batch_size = SHARD_BYTES // hot.length
    for start in range(0, len(hot.starts), batch_size):
        yield hot[start : start + batch_size].keyed_by_window().without_copies()


def _in_multiple_documents(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each group (numbered from 0) has members in more than one document."""
    representative_doc_ids = np.empty(group_ids.max(initial=-1) + 1, np.int64)
    representative_doc_ids[group_ids] = doc_ids
    return np.bincount(group_ids, representative_doc_ids[group_ids] != doc_ids) > 0


def _sort_chunk(chunk: pa.Table) -> pa.Table:
    """Sort a chunk deterministically so byte offsets are stable across steps and task retries."""
    return chunk.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _find_repeated_runs(
    texts: pa.Array, labels: np.ndarray, length: int
) -> list[np.ndarray]:
    """Return fragment indices, starts and ends for runs of windows seen in an earlier document."""
    is_duplicate = is_duplicate_text(texts, labels["doc_id"])
    duplicates = np.flatnonzero(is_duplicate)
    originals = np.flatnonzero(~is_duplicate)
    runs = [
        (
            duplicates,
            np.zeros_like(duplicates),
            labels["windows"][duplicates].astype(np.int64),
        )
    ]
    # After dropping exact duplicates, many keys occur in only one document and can be skipped.
    group_ids = np.unique(labels["key"][originals], return_inverse=True)[1]
    candidates = originals[
        _in_multiple_documents(group_ids, labels["doc_id"][originals])[group_ids]
    ]
    num_shards = ceil(
        (labels["windows"][candidates].sum() + length * len(candidates)) / SHARD_BYTES
    )
    for shard in range(num_shards):
        members = candidates[labels["key"][candidates] % num_shards == shard]
        content, offsets = unpack(texts.take(members), np.uint8)
        positions = _find_repeated_windows(content, offsets, labels[members], length)
        # Windows from different fragments are never adjacent, so a run never crosses fragments.
        run_offsets = find_runs(positions - np.arange(len(positions)))[1]
        starts = positions[run_offsets[:-1]]
        member_indices = np.searchsorted(offsets, starts, "right") - 1
        starts = starts - offsets[member_indices]
        runs.append((members[member_indices], starts, starts + np.diff(run_offsets)))
    return [np.concatenate(column) for column in zip(*runs)]


def _find_repeated_windows(
    content: np.ndarray, offsets: np.ndarray, labels: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted positions of a shard's windows that also occur in an earlier document."""
    symbols = to_terminated_symbols(content)
    sa = suffix_array(symbols)
    group_ids = np.empty(len(symbols), np.int64)
    group_ids[sa] = np.cumsum(permuted_lcp_array(symbols, sa).take(sa) < length) - 1
    positions = np.repeat(offsets[:-1], labels["windows"]) + local_indices(
        labels["windows"]
    )
    doc_ids = np.repeat(labels["doc_id"], labels["windows"])
    min_doc_ids = np.full(len(symbols), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, group_ids[positions], doc_ids)
    return positions[min_doc_ids[group_ids[positions]] < doc_ids]


def _remove_spans(chunk: pa.Table, replies: pa.Table) -> pa.Table:
    """Merge the duplicate spans in ``replies`` and remove them from the chunk's documents."""
    chunk = _sort_chunk(chunk)
    content, offsets = unpack(chunk["text"], np.uint8)
    spans = unpack(replies["spans"], np.int32)[0].reshape(-1, 2)
    starts, ends = np.sort(spans, axis=0).astype(np.int64).T
    # Merge overlapping or adjacent spans, except across document boundaries.
    is_new_span = np.isin(starts, offsets) | (starts > np.append(-1, ends)[:-1])
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    edges = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(content)])
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(span_offsets, relative_spans),
            "kept": pack(
                content[keep_mask],
                offsets - lengths_to_offsets(ends - starts)[span_offsets],
            ),
        }
    )
