"""Skew-aware joins for data in which one key holds a large share of the rows.

Hot keys are estimated from a sample. The estimate only affects how the work is partitioned:
every row is processed, and results are exact regardless of the sample.
"""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from rowtide.scratch import materialize
from rowtide.session import shuffle_partitions

# Maximum estimated size of a DataFrame that may be broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024
# Approximate maximum number of rows sorted by a single task.
TASK_ROWS = 200_000
# Groups up to this size are not worth splitting.
MIN_SLICE_ROWS = 20_000
# Larger groups are split once they exceed one slice. A DataFrame has this many slices per shuffle
# partition, capped at MAX_SLICES, which also bounds the hot keys and split points collected.
SLICES_PER_PARTITION = 8
MAX_SLICES = 65_536
# Number of sampled rows that represent one slice of a group.
SAMPLES_PER_SLICE = 32
# Target maximum rows per key that one task receives from each side of a many-to-many join.
TILE_ROWS = 1024


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the grouping keys. Collisions are harmless: colliding groups are split together."""
    return F.xxhash64(*keys) if keys else F.lit(0).cast("long")


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys``, targeting at most ``TASK_ROWS`` per task.

    Spark coalesces partitions by compressed size, which is a poor estimate of memory use when rows
    are similar, and never exceeds the session's shuffle partition count. Inputs that fit in one
    task are returned unchanged.
    """
    if row_count <= TASK_ROWS:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, ceil(row_count / TASK_ROWS)), *keys)


def sample_for_slicing(
    df: DataFrame, row_count: int, min_slice_rows: int
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, or return None if all fit in one slice.

    The sample represents at most ``MAX_SLICES`` slices, regardless of ``row_count``.
    """
    if row_count <= min_slice_rows:
        return None
    num_partitions = max(
        shuffle_partitions(df.sparkSession), ceil(row_count / TASK_ROWS)
    )
    num_slices = min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
    rows_per_slice = max(min_slice_rows, row_count / num_slices)
    return df.sample(min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)


def _estimate_column_bytes(field: StructField) -> Column:
    """Estimate the size of a column value in bytes, erring on the high side."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 16
    if isinstance(field.dataType, AtomicType):
        return F.lit(16)
    return F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0)) * 8 + 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``df`` in bytes."""
    return sum(
        (_estimate_column_bytes(field) for field in df.schema), F.lit(0).cast("long")
    )


def is_broadcast_size(size: int | None) -> bool:
    """Return whether a sum of :func:`estimate_row_bytes` is within ``BROADCAST_BYTES``."""
    return (size or 0) <= BROADCAST_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is small enough to broadcast."""
    return is_broadcast_size(df.agg(F.sum(estimate_row_bytes(df))).first()[0])


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with unique keys, broadcasting it if it fits and salting otherwise."""
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(on), how)
    return salted_join(df, table, on, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Perform a salted inner, left, semi or anti join to a table with one row per join key.

    Rows with a hot key are distributed across multiple salts, and only the hot keys' rows of
    ``table`` are replicated. ``like`` is a DataFrame with a similar key distribution that is
    cheaper to sample than ``df``. Streams cannot be sampled, so they are joined without salting.
    """
    num_salts = (
        None if df.isStreaming else _salt_counts(df if like is None else like, on)
    )
    if num_salts is None:
        return df.join(table, list(on), how)
    # Derive the salt from the row's content so it is deterministic across task retries.
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salts per key, or None if there are no hot keys.

    A hot key gets about one salt per sampled row, which is enough to balance the partitions.
    """
    hashes_df = df.select(group_hash(keys).alias("group"))
    sample_df = sample_for_slicing(hashes_df, hashes_df.count(), MIN_SLICE_ROWS)
    if sample_df is None:
        return None
    hot_keys_df = (
        sample_df.groupBy("group").count().filter(F.col("count") >= SAMPLES_PER_SLICE)
    )
    salt_tiers = defaultdict(list)
    for key_hash, sample_count in hot_keys_df.collect():
        salt_tiers[2 ** sample_count.bit_length()].append(key_hash)
    if not salt_tiers:
        return None
    cases = (
        F.when(group_hash(keys).isin(hashes), num_salts)
        for num_salts, hashes in salt_tiers.items()
    )
    return F.coalesce(*cases, F.lit(1))


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a skew-aware many-to-many inner join.

    The Cartesian product for each hot key is split into tiles of about ``TILE_ROWS`` by
    ``TILE_ROWS`` rows, which are distributed across tasks. Both sides are read twice.
    """
    keys_df = left.select(*on, F.lit(True).alias("_left")).unionByName(
        right.select(*on, F.lit(False).alias("_left"))
    )
    tile_counts_df = keys_df.groupBy(*on).agg(
        F.ceil(F.count_if("_left") / TILE_ROWS).alias("_across"),
        F.ceil(F.count_if(~F.col("_left")) / TILE_ROWS).alias("_down"),
    )
    hot_keys_df = tile_counts_df.filter(F.col("_across") * F.col("_down") > 1)
    if hot_keys_df.isEmpty():
        return left.join(right, list(on))
    hot_keys_df = materialize(hot_keys_df, "crowded-keys")
    tile_keys = [*on, "_across", "_down"]

    def partition_by_tile(df: DataFrame, salt_col: str, explode_col: str) -> DataFrame:
        with_counts_df = lookup_join(df, hot_keys_df, on).fillna(
            1, [salt_col, explode_col]
        )
        salted_df = with_counts_df.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        )
        replicated_df = salted_df.withColumn(
            explode_col, F.explode(F.sequence(F.lit(0), F.col(explode_col) - 1))
        )
        # Tiles have small inputs but large join outputs, so Spark must not coalesce them by size.
        return replicated_df.repartition(
            shuffle_partitions(df.sparkSession), *tile_keys
        )

    joined_df = partition_by_tile(left, "_across", "_down").join(
        partition_by_tile(right, "_down", "_across"), tile_keys
    )
    return joined_df.drop("_across", "_down")
