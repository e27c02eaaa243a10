"""Per-row binary search over a small sorted array, avoiding a join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def serialize_entry(struct: Column) -> Column:
    """Serialize a struct to JSON so it can be collected for :func:`sorted_array_literal`."""
    return F.to_json(struct, _EXACT_TIMES)


def sorted_array_literal(entries: Sequence[str], entry_type: DataType) -> Column:
    """Build a sorted array from JSON entries. Spark constant-folds it during query planning."""
    json_array = F.lit("[" + ",".join(entries) + "]")
    return F.sort_array(F.from_json(json_array, ArrayType(entry_type), _EXACT_TIMES))


def search_sorted(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements less than or equal to ``value`` in a sorted array of size ``length``."""
    strides = F.lit(
        [2**power for power in reversed(range(max(length, 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            should_advance = F.get(sorted_array, index + stride - 1) <= target
            return index + F.when(should_advance, stride).otherwise(0)

        return F.aggregate(strides, F.lit(0), advance)

    # Wrap the value in an array so it is evaluated once rather than at every search step.
    return F.transform(F.array(value), binary_search)[0]
