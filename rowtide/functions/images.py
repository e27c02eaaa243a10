"""Comparisons of the before and after images of a change event.

Images are compared field by field with null-safe equality. A null image has all-null fields.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.positions import DELETE


def images_differ(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Check whether any of ``fields`` differs between two row images."""
    return reduce(
        or_, (~old[name].eqNullSafe(new[name]) for name in fields), F.lit(False)
    )


def changed_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return the names of the ``fields`` that differ between two row images, in the given order."""
    changed_names = (
        F.when(~old[name].eqNullSafe(new[name]), F.lit(name)) for name in fields
    )
    return F.array_compact(F.array(*changed_names))


def affected_image() -> Column:
    """Return the before image for a delete and the after image otherwise."""
    return F.when(F.col("op") == DELETE, F.col("before_row")).otherwise(
        F.col("after_row")
    )
