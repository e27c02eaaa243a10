"""Price aggregations that are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A 38-digit decimal can sum 10^14 amounts below this limit without overflowing.
_EXACT_CENTS_LIMIT = 1e24


def cents(price: Column) -> Column:
    """Convert a price to whole cents, rounding half away from zero.

    The result is a double, so no finite 32-bit price can overflow it. Doubles add integers exactly
    up to 2^53, or about ninety trillion currency units. Multiplying a 32-bit price by 100 is exact;
    round a 64-bit price to two decimal places first.
    """
    return F.round(price.cast("double") * 100)


def total_cents(price: Column) -> Column:
    """Sum prices in cents, rounding each one first. Returns 0 if there are no prices."""
    return F.coalesce(F.sum(cents(price)), F.lit(0.0))


def total_price(price: Column) -> Column:
    """Return the :func:`total_cents` aggregate in currency units."""
    return total_cents(price) / 100


def balance_delta_columns(price: Column, sign: Column) -> dict[str, Column]:
    """Return the two delta columns to sum for a balance that supports retractions.

    In a double, an erroneous price of 1e20 would permanently destroy cent precision, even after
    being retracted. ``exact_cents`` is therefore a decimal, and only amounts too large for it go
    to ``excess_cents``. A null price contributes zero.
    """
    signed_cents = F.coalesce(cents(price), F.lit(0.0)) * sign
    fits_decimal = F.abs(signed_cents) < _EXACT_CENTS_LIMIT
    return {
        "exact_cents": F.when(fits_decimal, signed_cents)
        .otherwise(0.0)
        .cast("decimal(38,0)"),
        "excess_cents": F.when(fits_decimal, 0.0).otherwise(signed_cents),
    }


def balance(exact_cents: Column, excess_cents: Column) -> Column:
    """Combine the summed :func:`balance_delta_columns` into a balance in currency units."""
    return (exact_cents.cast("double") + excess_cents) / 100
