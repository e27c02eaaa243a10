"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled and concatenated for as many epochs as its target requires, and
the resulting stream is split into fixed-size blocks. The mix is a sequence of slots. Each slot is
assigned to the source whose cumulative weight interval contains the slot's van der Corput point,
and a source's n-th slot holds its n-th block. Any contiguous range of the mix therefore stays close
to the target proportions, without the long single-source runs that random sampling produces.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from rowtide.functions.search import search_sorted, sorted_array_literal
from rowtide.llm.documents import doc_id, text_or_empty
from rowtide.operators.ordered import (
    running_count,
    running_sum,
    scan_groups,
    top_n_per_group,
)
from rowtide.scratch import release_materialized, materialize
from rowtide.session import shuffle_partitions

# Bounded because weights are specified per source and the quota table is broadcast.
MAX_SOURCES = 100_000
# Rows that need more copies than this are replicated in batches across multiple tasks.
LOT_COPIES = 1000

Source = str | None


class _Quota(NamedTuple):
    """One source's word quota and its global word and block offsets."""

    name: Source
    number: int
    source_size: int
    target: float
    quota: int
    words_before: int
    blocks_before: int


_QUOTA_SCHEMA = """name string, number int, source_size long, target double, quota long,
    words_before long, blocks_before long"""


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix_sources`, exposed as a schedule, word counts or sampled rows."""

    _docs: DataFrame
    _placed: DataFrame
    _pieces: DataFrame

    def schedule(self) -> DataFrame:
        """Return the document segments, to be read in order of ``slot`` and ``place``.

        A segment covers ``n_words`` words of ``doc_id`` starting at ``first_word``, in the given
        ``epoch`` of its ``source``. Slot numbers have gaps. Only a source's last block can be
        partial.
        """
        columns = (
            "slot",
            "place",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
        )
        return self._pieces.select(*columns)

    def shares(self) -> DataFrame:
        """Return, for each input row, ``doc_id``, ``size``, its source's ``source_size`` and
        ``target``, ``taken`` (words sampled, including repeats), and ``source``."""
        return self._taken().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns, unordered, each repeated as often as sampled.

        Texts are never truncated: the one at a source's quota boundary is included if at least half
        of it is sampled. Copies are divided evenly among rows with the same id, source and text,
        and one of those rows supplies the remainder.
        """
        copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("long")
        by_key = self._taken().groupBy(
            F.struct("doc_id", "source", "variant").alias("key")
        )
        counts = by_key.agg(F.sum(copies).alias("copies"), F.count("*").alias("alike"))
        divmod_cols = (
            F.expr("copies div alike").alias("each"),
            F.expr("copies % alike").alias("rest"),
        )
        copy_counts = materialize(
            counts.where(F.col("copies") > 0).select("key", *divmod_cols), "copies"
        )
        keyed = self._docs.select(
            F.struct(*_identity()).alias("key"), F.struct("*").alias("row")
        )
        base_rows = _repeat_rows(keyed.join(copy_counts, "key"), F.col("each"))
        remainders = copy_counts.where(F.col("rest") > 0)
        if remainders.isEmpty():
            return base_rows
        remainder_rows = top_n_per_group(
            keyed.join(remainders, "key"), ["key"], ["key"], 1
        )
        return base_rows.union(_repeat_rows_in_batches(remainder_rows, F.col("rest")))

    def _taken(self) -> DataFrame:
        # The end offset in the shuffled corpus uniquely identifies non-empty rows, even duplicates.
        word_counts = self._pieces.groupBy("end", "size").agg(
            F.sum("n_words").alias("taken")
        )
        return self._placed.join(word_counts, ["end", "size"], "left").fillna(
            0, "taken"
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample ``total_share`` times the corpus word count, allocated to sources by ``weights``.

    ``weights`` is either a mapping from ``source`` to weight, defaulting to 0, or a sequence cycled
    over the sources in code point order. Each source is capped at ``max_epochs`` times its size, and
    any excess is redistributed to the others by weight. Each source contributes its target, rounded
    to a whole word. The result depends on ``seed``, but not on row order or partitioning.

    Words are separated by ASCII whitespace. A null or empty text has size 0 and is never sampled,
    and a very long text spans multiple blocks. Null is a valid source and sorts last. Rows with
    null or duplicate ids are treated like any other. Empty input returns an empty mix. Columns
    other than ``doc_id``, ``text`` and ``source`` do not affect sampling.
    """
    spark = docs.sparkSession
    n_words = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    doc_sizes = materialize(
        docs.select(*_identity(), n_words.alias("size")), "document-sizes"
    )
    sizes = _source_sizes(doc_sizes)
    if not isinstance(weights, Mapping):
        weights = dict(zip(sizes, cycle(weights)))
    targets = compute_source_targets(sizes, weights, total_share, max_epochs)
    first_words = [0, *accumulate(sizes.values())]
    first_blocks = [
        0,
        *accumulate(-(-round(words) // block_words) for words in targets.values()),
    ]
    quotas = [
        _Quota(
            name,
            n,
            sizes[name],
            float(words),
            round(words),
            first_words[n],
            first_blocks[n],
        )
        for n, (name, words) in enumerate(targets.items())
    ]

    join_condition = F.col("source").eqNullSafe(F.col("name"))
    with_quotas = doc_sizes.join(
        F.broadcast(_quota_table(spark, quotas)), join_condition
    )
    sort_keys = ["number", F.xxhash64(F.lit(seed), "doc_id", "variant"), "variant"]
    doc_offsets = materialize(
        scan_groups(with_quotas, [], sort_keys, {"end": running_sum("size")}),
        "shuffled",
    )
    release_materialized(doc_sizes)
    segments = _pieces(doc_offsets, max_epochs, block_words).join(
        _assign_block_slots(spark, first_blocks), "block"
    )
    return Mix(docs, doc_offsets, segments)


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_share: float,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate the word budget by weight, processing sources in the order they reach their caps."""
    if (
        total_share < 0
        or max_epochs < 1
        or any(weight < 0 for weight in weights.values())
    ):
        raise ValueError(
            "Weights and total_share must not be negative, nor max_epochs below 1"
        )
    exact_weights = {
        name: Fraction(str(weights[name])) for name in sizes if weights.get(name)
    }
    remaining_words = Fraction(str(total_share)) * sum(sizes.values())
    remaining_weight = sum(exact_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for name in sorted(
        exact_weights, key=lambda name: sizes[name] / exact_weights[name]
    ):
        cap = Fraction(max_epochs * sizes[name])
        targets[name] = min(
            cap, remaining_words * exact_weights[name] / remaining_weight
        )
        remaining_words -= targets[name]
        remaining_weight -= exact_weights[name]
    return targets


def _identity() -> list[Column]:
    source = F.col("source").cast("string").alias("source")
    return [doc_id(), source, F.xxhash64(text_or_empty()).alias("variant")]


def _repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Replicate each ``row`` struct ``copies`` times and expand it into columns."""
    return df.select(
        "row", F.explode(F.array_repeat(copies, copies.cast("int")))
    ).select("row.*")


def _repeat_rows_in_batches(df: DataFrame, copies: Column) -> DataFrame:
    """Apply :func:`_repeat_rows` in batches, for a few rows with unbounded positive copy counts."""
    batch_starts = F.sequence(F.lit(0), copies - 1, F.lit(LOT_COPIES))
    batches = df.withColumn("first", F.explode(batch_starts))
    repartitioned = batches.repartition(
        shuffle_partitions(df.sparkSession), "key", "first"
    )
    return _repeat_rows(
        repartitioned, F.least(copies - F.col("first"), F.lit(LOT_COPIES))
    )


def _source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    sizes = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"The corpus has more than {MAX_SOURCES} sources; group them first"
        )
    return {
        name: sizes[name]
        for name in sorted(sizes, key=lambda name: (name is None, name))
    }


def _quota_table(spark: SparkSession, quotas: list[_Quota]) -> DataFrame:
    schema = StructType.fromDDL(_QUOTA_SCHEMA)
    rows = [quota._asdict() for quota in quotas]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _pieces(doc_offsets: DataFrame, max_epochs: int, block_words: int) -> DataFrame:
    """Truncate each source's stream at its quota and split its documents at block boundaries."""
    offset = F.col("end") - F.col("size") - F.col("words_before")
    doc_epochs = (
        doc_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .withColumn("start", F.col("epoch") * F.col("source_size") + offset)
        .withColumn("stop", F.least(F.col("start") + F.col("size"), "quota"))
        .where(F.col("start") < F.col("stop"))
    )
    block_indices = F.expr(
        f"sequence(start div {block_words:d}, (stop - 1) div {block_words:d})"
    )
    block_start = F.col("rank") * block_words
    segment_start = F.greatest("start", block_start)
    return doc_epochs.withColumn("rank", F.explode(block_indices)).withColumns(
        {
            "block": F.col("blocks_before") + F.col("rank"),
            "place": segment_start - block_start,
            "first_word": segment_start - F.col("start"),
            "n_words": F.least("stop", block_start + block_words) - segment_start,
        }
    )


def _assign_block_slots(spark: SparkSession, first_blocks: list[int]) -> DataFrame:
    """Assign a ``block`` to each ``slot``. Blocks are numbered consecutively in source order.

    The first 2^k van der Corput points, scaled by 2^k, form the bit-reversal permutation of the
    k-bit integers. Each integer appears once, so every source gets exactly one slot per block.
    """
    n_blocks = first_blocks[-1]
    n_bits = max(1, (n_blocks - 1).bit_length())
    point = F.conv(F.reverse(F.lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    bounds = sorted_array_literal(list(map(str, first_blocks)), LongType())
    slots = spark.range(2**n_bits).where(point < n_blocks)
    source_slots = slots.select(
        F.col("id").alias("slot"),
        search_sorted(point, bounds, len(first_blocks)).alias("owner"),
    )
    ranked = scan_groups(source_slots, [], ["owner", "slot"], {"rank": running_count()})
    return ranked.select("slot", (F.col("rank") - 1).alias("block"))
