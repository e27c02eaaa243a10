"""Skew-tolerant ordered operations within groups.

A window function processes each group in one task, which fails when a hot key, such as a guest
account or a frequently updated row, holds a third of the table. :func:`scan_groups` splits such a
group into contiguous slices, runs the window on each slice, and adjusts the result using one small
summary per slice, such as the preceding value or running sum. Other groups use a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from rowtide.functions.search import (
    serialize_entry,
    search_sorted,
    sorted_array_literal,
)
from rowtide.operators import skew
from rowtide.scratch import materialize

Order = Sequence[Column | str]


def sort_key(order_by: Order) -> Column:
    """Combine multiple sort keys into one comparable struct."""
    keys = (F.col(key) if isinstance(key, str) else key for key in order_by)
    return F.struct(*(key.alias(f"key{index}") for index, key in enumerate(keys)))


def last_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the last row of each group. Map-side partial aggregation keeps hot keys cheap."""
    return _pick_per_group(df, keys, order_by, F.max_by)


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return _pick_per_group(df, keys, order_by, F.min_by)


def _pick_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_fn: Callable[[str, str], Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    packed = df.select(
        *keys, non_key_struct.alias("_row"), sort_key(order_by).alias("_order")
    )
    aggregated = packed.groupBy(*keys).agg(agg_fn("_row", "_order").alias("_row"))
    return aggregated.select(*keys, "_row.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark pushes the row number limit below the shuffle, so no task receives a whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed slice by slice.

    ``within`` evaluates the function over one slice, and ``summary`` aggregates a slice to one
    value. ``carry`` is a window function over a group's summaries that computes each slice's
    carry-in from the other slices, and ``combine`` merges that with the result of ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda result: result


def _frame_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _offset_scan(
    value: Column | str,
    offset_fn: Callable[[Column], Column],
    boundary_fn: Callable[[Column, Column], Column],
) -> Scan:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped = F.named_struct(F.lit("value"), value)
    return Scan(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda order_key: boundary_fn(wrapped, order_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        combine=F.coalesce,
        finish=lambda result: result["value"],
    )


def _cumulative_scan(
    value: Column | str,
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
    last_offset: int = 0,
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(_frame_up_to(window, last_offset)),
        summary=lambda order_key: agg_fn(value),
        carry=lambda summary, window: agg_fn(summary).over(_frame_up_to(window, -1)),
        combine=combine_fn,
    )


def lag_scan(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the previous row, or null for the group's first row."""
    return _offset_scan(value, F.lag, F.max_by)


def lead_scan(value: Column | str) -> Scan:
    """Return a scan for ``value`` in the next row, or null for the group's last row."""
    return _offset_scan(value, F.lead, F.min_by)


def running_sum(value: Column | str) -> Scan:
    """Return a scan for the sum of ``value`` through the current row, ignoring nulls."""
    return _cumulative_scan(
        value, F.sum, lambda partial, carry: F.coalesce(partial + carry, partial, carry)
    )


def running_count(condition: Column | None = None) -> Scan:
    """Return a scan for the inclusive running count of rows matching ``condition``, or all rows."""
    increment = F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    return running_sum(increment)


def running_max(value: Column | str) -> Scan:
    """Return a scan for the maximum ``value`` through the current row, ignoring nulls."""
    return _cumulative_scan(value, F.max, F.greatest)


def preceding_max(value: Column | str) -> Scan:
    """Return a scan for the maximum ``value`` before the current row, ignoring nulls."""
    return _cumulative_scan(value, F.max, F.greatest, last_offset=-1)


def running_min(value: Column | str) -> Scan:
    """Return a scan for the minimum ``value`` through the current row, ignoring nulls."""
    return _cumulative_scan(value, F.min, F.least)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    *steps: Mapping[str, Scan],
    like: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add window function columns per group, splitting skewed groups across tasks.

    ``order_by`` lists ascending sort keys and should be unique within a group, since tied rows
    stay in one slice. With no ``keys``, the whole DataFrame is one group. Each step maps new column
    names to scans and may reference columns from earlier steps; all steps share one shuffle.

    ``df`` must be deterministic, because it is read once for the skewed groups, with a pushed-down
    filter on their keys, and once for the rest. Skew is detected by counting and sampling ``like``,
    a cheaper DataFrame with roughly the same keys and sort keys, which defaults to ``df``. Its row
    count also sets the number of tasks, so task size stays bounded as the data grows.

    With ``distinct``, rows are deduplicated first. Non-skewed groups need no extra shuffle for it.
    """
    like = df if like is None else like
    row_count = like.count()

    def scan_non_skewed(groups: DataFrame) -> DataFrame:
        repartitioned = skew.repartition_by_keys(groups, keys, row_count)
        return _scan_unsliced(
            repartitioned.distinct() if distinct else repartitioned,
            keys,
            order_by,
            steps,
        )

    split_points = _find_split_points(like, row_count, keys, order_by)
    if not split_points:
        return scan_non_skewed(df)
    # Embed the split points as a literal so every plan branch and retry uses the same boundaries.
    range_key = _group_sort_key(keys, order_by)
    boundaries = sorted_array_literal(
        [point["place"] for point in split_points],
        df.select(range_key).schema[0].dataType,
    )
    is_skewed = _is_split_group(df, keys, split_points)
    # Duplicates of a row cannot be split across slices, so deduplicate before slicing.
    skewed = (df.distinct() if distinct else df).filter(is_skewed)
    sliced = skewed.withColumn(
        "_slice", search_sorted(range_key, boundaries, len(split_points))
    )
    if keys:
        sliced = materialize(sliced, "oversized-groups")
    repartitioned = skew.repartition_by_keys(sliced, [*keys, "_slice"], row_count)
    for step in steps:
        carries = _compute_carries(sliced, keys, order_by, step)
        sliced = repartitioned = _scan_slices(
            repartitioned, carries, keys, order_by, step
        )
    if not keys:
        return sliced.drop("_slice")
    return scan_non_skewed(df.filter(~is_skewed)).unionByName(sliced.drop("_slice"))


def _scan_unsliced(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    steps: Sequence[Mapping[str, Scan]],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    for step in steps:
        results = {
            name: scan.finish(scan.within(window)) for name, scan in step.items()
        }
        df = df.withColumns(results)
    return df


def _round_trip_safe_keys(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the keys whose values round-trip losslessly between Spark and Python."""
    safe_types = (IntegralType, StringType)
    return [key for key in keys if isinstance(df.schema[key].dataType, safe_types)]


def _is_split_group(
    df: DataFrame, keys: Sequence[str], split_points: Sequence[Row]
) -> Column:
    """Match rows in split groups. Value filters allow pushdown; the hash checks the full key."""
    predicates = [
        _null_safe_isin(key, {point["keys"][key] for point in split_points})
        for key in _round_trip_safe_keys(df, keys)
    ]
    if not len(keys) == len(predicates) == 1:
        predicates.append(
            skew.group_hash(keys).isin(
                sorted({point["group"] for point in split_points})
            )
        )
    return reduce(and_, predicates)


def _null_safe_isin(name: str, values: set) -> Column:
    """Build an IN predicate that is never null, so its negation matches all other rows."""
    is_match = F.isnotnull(name) & F.col(name).isin(sorted(values - {None}))
    return is_match | F.isnull(name) if None in values else is_match


def _group_sort_key(keys: Sequence[str], order_by: Order) -> Column:
    return sort_key([skew.group_hash(keys), *order_by])


def _find_split_points(
    df: DataFrame, row_count: int, keys: Sequence[str], order_by: Order
) -> list[Row]:
    """Sample evenly spaced split points in skewed groups, at most a few per shuffle partition."""
    # Without keys there is only one group, so split it for parallelism even if it is small.
    min_slice_rows = skew.MIN_SLICE_ROWS if keys else skew.SAMPLES_PER_SLICE
    safe_keys = F.struct(*_round_trip_safe_keys(df, keys)).alias("keys")
    candidates = df.select(_group_sort_key(keys, order_by).alias("place"), safe_keys)
    sample = skew.sample_for_slicing(candidates, row_count, min_slice_rows)
    if sample is None:
        return []
    group_hash = F.col("place.key0")
    rank = F.row_number().over(Window.partitionBy(group_hash).orderBy("place"))
    split_points = sample.withColumn("rank", rank).filter(
        F.col("rank") % skew.SAMPLES_PER_SLICE == 0
    )
    serialized_boundary = serialize_entry(F.col("place")).alias("place")
    return split_points.select(
        group_hash.alias("group"), serialized_boundary, "keys"
    ).collect()


def _compute_carries(
    df: DataFrame, keys: Sequence[str], order_by: Order, scans: Mapping[str, Scan]
) -> DataFrame:
    """Return one row per slice with the carry-in values from the other slices in its group."""
    slice_keys = [*keys, "_slice"]
    summaries = (
        df.withColumn("_order", sort_key(order_by))
        .groupBy(*slice_keys)
        .agg(
            *(scan.summary(F.col("_order")).alias(name) for name, scan in scans.items())
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_cols = (
        scan.carry(F.col(name), group_window).alias(name)
        for name, scan in scans.items()
    )
    return summaries.select(
        F.struct(*slice_keys).alias("_carried_to"),
        F.struct(*carry_cols).alias("_carried"),
    )


def _scan_slices(
    df: DataFrame,
    carries: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    scans: Mapping[str, Scan],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    partial = df.withColumns(
        {name: scan.within(slice_window) for name, scan in scans.items()}
    )
    # Safe to broadcast: there are at most two slices per split point, regardless of row count.
    join_condition = F.struct(*slice_keys) == F.col("_carried_to")
    joined = partial.join(F.broadcast(carries), join_condition, "left")
    results = {
        name: scan.finish(scan.combine(F.col(name), F.col("_carried")[name]))
        for name, scan in scans.items()
    }
    return joined.withColumns(results).drop("_carried_to", "_carried")
