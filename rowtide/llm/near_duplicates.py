"""Near-duplicate document clustering with Order MinHash and banded alignment.

Texts that share a signature fall into the same LSH bucket, and only those are aligned. A bucket may
hold a third of the corpus, so its candidate pairs are never fully enumerated:

1. Exact duplicates are collapsed into a single node first.
2. Each bucket member is aligned with the bucket's most central member. This connects a group of
   near duplicates with one alignment per text.
3. If a bucket still spans several clusters, its members are filtered by shingle overlap. A text
   that shares too few shingles with other clusters cannot have another match. This prunes buckets
   whose members share only boilerplate.
4. Members still outside their bucket's largest cluster probe the others tile by tile, covering more
   tiles in each pass. A text stops probing once it joins that cluster, so only texts that belong to
   no such cluster probe every tile.

Every pair in a bucket is therefore aligned, safely pruned, or already in the same cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import order_minhash
from rowtide.llm.documents import (
    doc_id,
    row_key,
    text_bytes,
    text_digest,
    filter_by_keys,
    exclude_by_keys,
)
from rowtide.llm.ragged import lengths_to_offsets
from rowtide.llm.workers import batched_udf, map_rows
from rowtide.operators.graph import connected_components
from rowtide.operators.ordered import top_n_per_group
from rowtide.operators.skew import lookup_join, salted_join
from rowtide.scratch import materialize, materialize_with_cleanup

# Approximate number of shingles per tile. A task holds one tile in memory at a time.
TILE_SHINGLES = 100_000
# Tiles probed per text in the first pass, and the factor by which the range grows in each pass.
PROBE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if at least ``threshold`` of the longer text's shingles (of
    ``shingle_words`` words each) align in order with the other's. Case and punctuation are ignored.
    This is an edit similarity: 0.8 implies a Jaccard similarity of at least two thirds, and moved
    text counts as changed.

    Each of the ``signatures`` signatures samples ``sampled`` shingles. With the defaults, the false
    negative rate is about 2 in 10,000 for a pair exactly at the threshold, and below 1 in 10
    million for a pair with a Jaccard similarity of 0.8.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    signatures: int = 24
    sampled: int = 3

    def sketch(self, text: bytes) -> np.ndarray:
        """Compute the Order MinHash signatures of a text."""
        shingles = order_minhash.hash_shingles(
            order_minhash.hash_words(text), self.shingle_words
        )
        return order_minhash.sketch(shingles, self.signatures, self.sampled)

    def labelled_shingles(self, word_hashes: bytes) -> np.ndarray:
        """Compute occurrence-labelled shingles from serialized word hashes."""
        return order_minhash.label_occurrences(self._shingles(word_hashes)).view(
            np.int64
        )

    def holds(self, first_hashes: bytes, second_hashes: bytes) -> bool:
        """Return whether two texts, given as serialized word hashes, are near duplicates."""
        first = self._shingles(first_hashes)
        second = self._shingles(second_hashes)
        return order_minhash.has_common_subsequence(
            first, second, self.needed(max(len(first), len(second)))
        )

    def needed(self, num_shingles: int) -> int:
        """Return the minimum number of matches that meets the threshold, using exact arithmetic."""
        return ceil(Fraction(str(self.threshold)) * num_shingles)

    def _shingles(self, word_hashes: bytes) -> np.ndarray:
        return order_minhash.hash_shingles(
            np.frombuffer(word_hashes, "<u4"), self.shingle_words
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns ``doc_id``, ``class_id``, ``class_size`` (in rows) and a ``kept`` flag for every row. A
    cluster is a connected component of near-duplicate pairs. Its id is its smallest ``doc_id``, and
    that document is kept.

    Null, empty and blank texts form one cluster. A text shorter than a shingle matches only texts
    with the same words, and very long texts are sketched and aligned in full. Null ids sort last.
    Different texts with the same id are separate documents; if they share a cluster, a hash breaks
    the tie. Exact duplicate rows get the same result. Empty input returns no rows. Other columns
    are ignored.
    """
    columns = ("row_key.doc_id", "class_id", "class_size", "kept")
    return materialize_with_cleanup(
        lambda: _assign_clusters(docs, similarity).select(*columns), "classes"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicates` cluster."""

    def find_duplicate_keys() -> DataFrame:
        key_counts = (
            _assign_clusters(docs, similarity).groupBy("row_key", "kept").count()
        )
        return key_counts.filter(~F.col("kept") | (F.col("count") > 1))

    duplicate_keys = materialize_with_cleanup(find_duplicate_keys, "duplicates")
    unique_docs = exclude_by_keys(docs, duplicate_keys)
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    duplicates = filter_by_keys(docs, kept_duplicate_keys).select(
        row_key(), F.struct("*").alias("row")
    )
    return unique_docs.union(
        top_n_per_group(duplicates, ["row_key"], ["row_key"], 1).select("row.*")
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch_udf = batched_udf(docs.sparkSession, similarity.sketch, "array<long>")
    sketches = materialize(
        docs.select(row_key(), sketch_udf(text_bytes()).alias("sketch")), "sketches"
    )
    sketches = sketches.withColumn("digest", F.col("row_key.digest"))
    distinct_texts = sketches.groupBy("digest").agg(
        F.min("row_key.doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
    )
    # Materialize to keep the node ids stable. They differ between runs, but the clusters do not.
    texts = materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "texts"
    )

    labelled = _with_components(
        texts.drop("sketch"), _components(docs, texts, similarity)
    )
    doc_key = F.struct("doc_id", "digest")
    clusters = labelled.groupBy("component").agg(
        F.min_by(doc_key, F.struct(F.isnull("doc_id"), doc_key)).alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    duplicate_clusters = clusters.filter(F.col("class_size") > 1)
    text_clusters = _join_aggregate(
        labelled.select("digest", "component"), duplicate_clusters, "component"
    )
    canonical_key = F.coalesce("keeper", "row_key")
    return _join_aggregate(
        sketches.drop("sketch"), text_clusters.drop("component"), "digest", "left"
    ).select(
        "row_key",
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (F.col("row_key") == canonical_key).alias("kept"),
    )


def _join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate back, materializing it first so it can be sized and hot keys split."""
    return lookup_join(rows, materialize(aggregated, f"per-{key}"), [key], how)


def _components(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    members = _shared_buckets(texts)
    word_hashes = materialize(_word_hashes(docs, texts, members), "word-hashes")
    non_centres = members.filter(F.col("node") != F.col("centre"))
    candidate_pairs = non_centres.select(
        F.col("centre").alias("a"), F.col("node").alias("b")
    )
    components = connected_components(
        _verify_pairs(candidate_pairs, word_hashes, similarity)
    )

    unresolved = materialize(
        _group_by_largest_component(_with_components(non_centres, components)),
        "undecided",
    )
    if unresolved.isEmpty():
        return components
    return _search_tiles(
        _filter_by_shingle_overlap(unresolved, word_hashes, similarity),
        components,
        similarity,
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centre`` for buckets with at least two nodes.

    The centre is the member with the largest total bucket size. Among edited copies, that is the
    original.
    """
    members = texts.select(F.explode("sketch").alias("bucket"), "node")
    bucket_sizes = members.groupBy("bucket").count().filter(F.col("count") > 1)
    shared_members = materialize(
        _join_aggregate(members, bucket_sizes, "bucket"), "members"
    )
    centrality = shared_members.groupBy("node").agg(F.sum("count").alias("company"))
    centres = (
        shared_members.join(centrality, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "node"))["node"].alias("centre"))
    )
    return _join_aggregate(shared_members.drop("count"), centres, "bucket")


def _word_hashes(docs: DataFrame, texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of each ``node`` that shares a bucket.

    Only the copy with the smallest id is used, so the other duplicates cannot skew a single task.
    """
    # Use the hash of the id as a null-safe join key.
    id_hash = F.xxhash64(doc_id()).alias("holder")
    node_keys = texts.select("digest", id_hash, "node").join(
        members.select("node").distinct(), "node"
    )
    contents = docs.select(
        text_digest().alias("digest"), id_hash, text_bytes().alias("text")
    )
    hash_words_udf = batched_udf(
        docs.sparkSession,
        lambda text: order_minhash.hash_words(text).tobytes(),
        "binary",
    )
    matched = lookup_join(
        contents, materialize(node_keys, "wanted-texts"), ["digest", "holder"], "inner"
    )
    return matched.select("node", hash_words_udf("text").alias("words")).dropDuplicates(
        ["node"]
    )


def _verify_pairs(
    pairs: DataFrame, word_hashes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs ``a, b`` that are near duplicates, aligning each distinct pair once."""
    pairs = joined = materialize(pairs.distinct(), "pairs")
    for side in ("b", "a"):
        joined = salted_join(
            joined, word_hashes.toDF(side, f"{side}_words"), [side], "inner", pairs
        )
    is_similar_udf = batched_udf(word_hashes.sparkSession, similarity.holds, "boolean")
    return joined.filter(is_similar_udf("a_words", "b_words")).select("a", "b")


def _group_by_largest_component(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the bucket's largest component as ``host``.

    The many buckets of one duplicate group have the same ``host``, so they are searched together.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("host"),
        F.count("*").alias("n"),
    )
    joined = _join_aggregate(
        members, largest_components.filter(F.col("n") > 1), "bucket"
    )
    return joined.select("host", "node", "component").distinct()


def _filter_by_shingle_overlap(
    members: DataFrame, word_hashes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components, and attach their ``words``."""

    def compute_shingles(hashes: bytes) -> tuple[np.ndarray, int]:
        labelled = similarity.labelled_shingles(hashes)
        return labelled, similarity.needed(len(labelled))

    shingles_udf = batched_udf(
        word_hashes.sparkSession, compute_shingles, "labelled array<long>, needed long"
    )
    nodes = members.select("node", "component").distinct().join(word_hashes, "node")
    texts = materialize(
        nodes.withColumn("own", shingles_udf("words")).drop("words"), "shingles"
    )
    shingle = F.explode("own.labelled").alias("shingle")
    shingles = texts.select("node", "component", "own.needed", shingle)
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    shingle_flags = shingles.groupBy("shingle").agg(spans_components)
    shared = _join_aggregate(
        shingles, shingle_flags.filter("spans").drop("spans"), "shingle", "left_semi"
    )
    candidates = (
        shared.groupBy("node", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
    )
    return members.select("host", "node").join(
        candidates.select("node").join(word_hashes, "node"), "node"
    )


def _search_tiles(
    members: DataFrame, components: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Extend ``components`` with the near-duplicate edges found within each ``host`` group."""
    members = materialize(members, "hopeful")
    num_tiles = F.ceil(F.sum(F.length("words") / 4 + 1) / TILE_SHINGLES).alias("tiles")
    with_tile_counts = _join_aggregate(
        members, members.groupBy("host").agg(num_tiles), "host"
    )
    tiled = with_tile_counts.withColumn("tile", F.pmod(F.xxhash64("node"), "tiles"))
    start_offset, end_offset = 0, PROBE_GROWTH_FACTOR
    while True:
        build_side = _with_components(
            tiled.filter(F.col("tiles") > start_offset), components
        )
        build_side = lookup_join(build_side, components.toDF("host", "home"), ["host"])
        build_side = materialize(build_side, "residents")
        probe_side = build_side.filter(F.col("component") != F.coalesce("home", "host"))
        (max_tiles,) = probe_side.agg(F.max("tiles")).first()
        if max_tiles is None:
            return components
        edges = materialize(
            _probe_tiles(build_side, probe_side, start_offset, end_offset, similarity),
            "links",
        )
        if not edges.isEmpty():
            components = connected_components(components.toDF("a", "b").union(edges))
        if max_tiles <= end_offset:
            return components
        start_offset = end_offset
        end_offset = end_offset * PROBE_GROWTH_FACTOR


def _probe_tiles(
    build_side: DataFrame,
    probe_side: DataFrame,
    start_offset: int,
    end_offset: int,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between components by probing a range of tiles.

    Each probe row searches the tiles at offsets ``[start_offset, end_offset)`` from its own.
    """
    offsets = F.sequence(F.lit(start_offset), F.least("tiles", F.lit(end_offset)) - 1)
    probe_rows = probe_side.withColumn("step", F.explode(offsets)).withColumns(
        {
            "tile": (F.col("tile") + F.col("step")) % F.col("tiles"),
            "visits": F.lit(True),
        }
    )
    columns = ("host", "tile", "visits", "component", "words")
    build_rows = build_side.withColumn("visits", F.lit(False))
    rows = build_rows.select(*columns).union(probe_rows.select(*columns))
    partitioned = rows.repartition("host", "tile").sortWithinPartitions(
        "host", "tile", "visits"
    )
    return map_rows(
        partitioned, partial(_link_probe_rows, similarity), "a long, b long"
    )


def _link_probe_rows(
    similarity: SimilarityConfig, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    """Index each tile's build rows in memory, then stream its probe rows and yield the edges."""
    for _, tile_rows in groupby(rows, itemgetter(0, 1)):
        tile = None
        for is_probe, side_rows in groupby(tile_rows, itemgetter(2)):
            if not is_probe:
                tile = _Tile(similarity, *zip(*(row[3:] for row in side_rows)))
            elif tile:
                for *_, component, word_hashes in side_rows:
                    yield from tile.link(component, word_hashes)


class _Tile:
    """In-memory index that counts a probe's shingle overlap with every text in one NumPy pass."""

    def __init__(
        self, similarity: SimilarityConfig, components: tuple, word_hashes: tuple
    ) -> None:
        self._similarity = similarity
        self._words = word_hashes
        self._components = np.array(components)
        self._merged_into: dict[int, int] = {}
        shingles = list(map(similarity.labelled_shingles, word_hashes))
        self._needed = np.array(
            [similarity.needed(len(text_shingles)) for text_shingles in shingles]
        )
        self._starts = lengths_to_offsets(list(map(len, shingles)))[:-1]
        self._distinct, self._numbers = np.unique(
            np.concatenate(shingles), return_inverse=True
        )

    def link(self, component: int, word_hashes: bytes) -> Iterator[tuple[int, int]]:
        """Yield one edge from the probe's component to each other component that has a match."""
        while component in self._merged_into:
            component = self._merged_into[component]
        probe_shingles = self._similarity.labelled_shingles(word_hashes)
        positions = np.searchsorted(self._distinct, probe_shingles).clip(
            max=len(self._distinct) - 1
        )
        is_shared = np.zeros(len(self._distinct), np.int32)
        is_shared[positions[self._distinct[positions] == probe_shingles]] = 1
        overlap_counts = np.add.reduceat(is_shared.take(self._numbers), self._starts)
        is_candidate = overlap_counts >= self._needed.clip(
            min=self._similarity.needed(len(probe_shingles))
        )
        for index in np.flatnonzero(is_candidate & (self._components != component)):
            other = int(self._components[index])
            if other != component and self._similarity.holds(
                word_hashes, self._words[index]
            ):
                yield component, other
                self._components[self._components == component] = other
                self._merged_into[component] = other
                component = other
