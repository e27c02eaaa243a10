"""Running totals, updated incrementally by each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_up(stored: DataFrame, new: DataFrame, group: Sequence[str]) -> DataFrame:
    """Union ``stored`` and ``new``, group by ``group``, and sum every other column."""
    sums = (F.sum(name).alias(name) for name in stored.columns if name not in group)
    return stored.unionByName(new).groupBy(*group).agg(*sums)
