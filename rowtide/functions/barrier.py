"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown on the resulting column.

    Spark pushes a filter below a projection by inlining the projected expressions, which reparses
    the input for every reference to a parsed column. It cannot do this for generator output,
    while filters on the other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))
