"""Nearest-centroid language identification.

Each text is represented as an L2-normalized TF-IDF vector over hashed character n-grams, using the
square root of each count as the term frequency. Each language has several centroids, fitted with
spherical k-means, so that different scripts or registers are not averaged together. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is far below the expected value for a text of the same length and language.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.documents import doc_id, text_bytes, text_or_empty
from rowtide.llm.ragged import find_runs
from rowtide.llm.workers import batched_udf, map_rows
from rowtide.operators.ordered import top_n_per_group
from rowtide.scratch import release_materialized, materialize

UNDETERMINED = "und"
NGRAM_LENGTH = 3
FEATURE_BITS = 15
FEATURES = 2**FEATURE_BITS
# At this limit, the model takes 32 MiB times centroids_per_language on every executor.
MAX_LANGUAGES = 256
# Clusters below this fraction of their language's sample are treated as mislabelled data or noise.
MIN_CLUSTER_SHARE = 0.1
CLUSTERING_STEPS = 10

_MARK, _LETTER = 1, 2
_VECTOR_SCHEMA = "features array<int>, counts array<int>"
# 2^32 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The log2 n-gram counts at which each language's expected cosine similarity is precomputed.
_LOG_LENGTHS = np.arange(32)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    ``centroids`` has one column per entry in ``languages``, where a language may appear repeatedly.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    usual_cosines: dict[str, np.ndarray]

    def classify(self, text: bytes, tolerance: float) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        features, counts = _count_ngrams(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, not len(features)
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        language = self.languages[cosines.argmax()]
        cosine = min(1.0, round(float(cosines.max()), 5))
        expected = np.interp(
            np.log2(counts.sum()), _LOG_LENGTHS, self.usual_cosines[language]
        )
        return language, cosine, bool(cosine < (1 - tolerance) * expected)


def train_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    The IDF and rejection thresholds are computed from all such rows. Only the centroids are fitted
    on a sample, of at most ``sample_per_language`` distinct, untruncated texts. The model is
    independent of row order and partitioning. If no rows qualify, the model has no languages.
    """
    is_usable = F.col("lang").isNotNull() & text_or_empty().rlike(r"\p{L}")
    examples = labelled.filter(is_usable).select(
        F.col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    )
    hash_thresholds = _sample_hash_thresholds(examples, sample_per_language)
    if not hash_thresholds:
        return LanguageModel([], np.empty((FEATURES, 0)), np.ones(FEATURES), {})
    idf, feature_totals = _corpus_statistics(examples)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = sample.sort_by("draw")["vector"].combine_chunks()
        centroids = _spherical_kmeans(vectors, idf, centroids_per_language)
        serialized = pa.array([centroids.astype(np.float32).tobytes()])
        return pa.table({"lang": sample["lang"][:1], "centroids": serialized})

    ngram_udf = batched_udf(labelled.sparkSession, _count_ngrams, _VECTOR_SCHEMA)
    sample = examples.filter(F.xxhash64("text") <= _lookup_by_language(hash_thresholds))
    vectors = sample.select(
        "lang", F.xxhash64("text").alias("draw"), ngram_udf("text").alias("vector")
    )
    fitted = (
        vectors.dropDuplicates(["lang", "draw"])
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroids binary")
    )
    centroids = {
        language: np.frombuffer(serialized, np.float32).reshape(-1, FEATURES)
        for language, serialized in sorted(fitted.collect())
    }
    return LanguageModel(
        [language for language, matrix in centroids.items() for _ in matrix],
        np.ascontiguousarray(np.vstack(list(centroids.values())).T),
        idf,
        {
            lang: _expected_cosines(feature_totals[lang], idf, matrix)
            for lang, matrix in centroids.items()
        },
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` per row.

    A text is rejected if its score is below the expected score by more than the fraction
    ``tolerance``; it is still assigned its nearest language. No shuffle is required.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. A model with
    no languages also labels all other texts ``und``, but does not reject them. Long texts are not
    truncated. Ties resolve to the first language in sort order. Rows are classified independently,
    so null and duplicate ids pass through, and empty input returns no rows. Other columns,
    including ``lang``, are ignored.
    """
    predictions = docs.select(
        doc_id(), _predict_language(docs, model, tolerance).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, preserving all columns."""
    return docs.filter(~_predict_language(docs, model, tolerance)["rejected"])


def _predict_language(
    docs: DataFrame, model: LanguageModel, tolerance: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    classify_udf = batched_udf(
        docs.sparkSession,
        lambda text: broadcast_model.value.classify(text, tolerance),
        "lang_pred string, score double, rejected boolean",
    )
    return classify_udf(text_bytes())


@cache
def _character_kinds() -> np.ndarray:
    """Build a lookup table classifying each code point as a letter, combining mark, or neither."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    kinds = np.zeros(len(all_chars), np.uint8)
    for kind, pattern in ((_MARK, r"\p{M}+"), (_LETTER, r"\p{L}+")):
        for match in regex.finditer(pattern, all_chars):
            kinds[match.start() : match.end()] = kind
    return kinds


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams and their counts, over lowercased words and boundaries."""
    lowercased = f" {text.decode(errors='replace').lower()} "
    code_points = np.frombuffer(lowercased.encode("utf-32-le"), "<u4")
    kinds = _character_kinds().take(code_points)
    if kinds.max() < _LETTER:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    # Collapse each run of non-word characters into a single zero.
    in_word = kinds > 0
    code_points = (code_points * in_word).compress(
        in_word | np.append(in_word[1:], True)
    )
    hashes = code_points * _HASH_MULTIPLIER
    ngrams = [hashes.compress(code_points > 0)]
    for offset in range(1, NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] >> 7) ^ hashes[:-1] ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        ngrams.append(hashes)
    features, bounds = find_runs(np.sort(np.concatenate(ngrams) >> (32 - FEATURE_BITS)))
    return features.astype(np.int32), (bounds[1:] - bounds[:-1]).astype(np.int32)


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = np.sqrt(counts, dtype=np.float32) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _sample_hash_thresholds(examples: DataFrame, sample_size: int) -> dict[str, int]:
    """Return the largest of the ``sample_size`` smallest distinct text hashes per language."""
    hashes = examples.select("lang", F.xxhash64("text").alias("draw")).distinct()
    hashes = materialize(hashes, "draws")
    counts = dict(hashes.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    # Hashes are uniformly distributed, so the counts give approximate cutoffs to prefilter on.
    oversample_size = 2 * sample_size + 50
    cutoffs = {
        lang: 2**64 * min(oversample_size, n) // n - 2**63 - 1
        for lang, n in counts.items()
    }
    candidates = hashes.filter(F.col("draw") <= _lookup_by_language(cutoffs))
    smallest_hashes = top_n_per_group(candidates, ["lang"], ["draw"], sample_size)
    thresholds = dict(smallest_hashes.groupBy("lang").agg(F.max("draw")).collect())
    release_materialized(hashes)
    return thresholds


def _lookup_by_language(values: dict[str, int]) -> Column:
    """Return a column that looks up each row's ``lang`` in ``values``."""
    return F.from_json(F.lit(json.dumps(values)), "map<string, long>")[F.col("lang")]


def _corpus_statistics(examples: DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Compute each feature's IDF and its total count per language."""
    partials = map_rows(
        examples,
        _count_partition_features,
        "lang string, feature int, documents long, times long",
    )
    aggregated = partials.groupBy("lang", "feature").sum("documents", "times")
    languages, features, doc_counts, term_counts = (
        col.to_numpy() for col in aggregated.toArrow()
    )
    doc_frequencies = np.bincount(features, doc_counts, FEATURES + 1)
    idf = 1 + np.log((1 + doc_frequencies[FEATURES]) / (1 + doc_frequencies[:FEATURES]))
    totals = defaultdict(lambda: np.zeros(FEATURES + 1))
    for language, feature, count in zip(languages, features, term_counts):
        totals[language][feature] = count
    return idf.astype(np.float32), {
        lang: counts[:FEATURES] for lang, counts in totals.items()
    }


def _count_partition_features(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Yield one partition's document and term counts by language and feature.

    The sentinel feature at index ``FEATURES`` holds the language's total document count.
    """
    counts_by_language = defaultdict(lambda: np.zeros((2, FEATURES + 1), np.int64))
    for language, text in examples:
        features, counts = _count_ngrams(text)
        doc_counts, term_counts = counts_by_language[language]
        doc_counts[FEATURES] += 1
        doc_counts[features] += 1
        term_counts[features] += counts
    for language, (doc_counts, term_counts) in counts_by_language.items():
        seen = np.flatnonzero(doc_counts)
        for row in zip(
            seen.tolist(), doc_counts[seen].tolist(), term_counts[seen].tolist()
        ):
            yield language, *row


def _spherical_kmeans(
    sample: pa.StructArray, idf: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Run spherical k-means with deterministic initialization.

    Returns one centroid per row, omitting clusters that are too small.
    """
    vectors = []
    for vector in sample:
        features, counts = (
            vector[field].values.to_numpy() for field in ("features", "counts")
        )
        vectors.append((features, _normalized_tfidf(features, counts, idf)))
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(CLUSTERING_STEPS):
        sums = np.zeros((n_clusters, FEATURES))
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        cluster_sizes = np.bincount(assignments, minlength=n_clusters)
        sums = sums[
            cluster_sizes >= min(MIN_CLUSTER_SHARE * len(vectors), cluster_sizes.max())
        ]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = np.array(
            [(centroids[:, idx] @ weights).argmax() for idx, weights in vectors]
        )
    return centroids


def _expected_cosines(
    totals: np.ndarray, idf: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Estimate cosine similarity by length for texts drawn from a language's n-gram distribution.

    The expected square root of a Poisson count with mean m is approximately m / sqrt(1 + m).
    """
    means = np.outer(2.0**_LOG_LENGTHS, totals / totals.sum())
    dot_products = (means / np.sqrt(1 + means) * idf) @ centroids.T
    return dot_products.max(axis=1) / np.sqrt(means @ idf**2)
