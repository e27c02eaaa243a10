"""Strict parsing of string values and matching of names against include lists."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
)

# Spark's casts also accept inputs such as '1.5f', 'Infinity' or a bare year, so the text must match
# one of these patterns first. The capture group holds the part to cast.
_INTEGER = r"([+-]?[0-9]++)"
_DECIMAL = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_WHOLE_SECONDS = (
    r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]++)?"
)
_TYPE_PATTERNS = (
    (IntegralType, _INTEGER),
    (FractionalType, _DECIMAL),
    (TimestampNTZType, _WHOLE_SECONDS),
)

# Matches one include list entry. Commas that are escaped or inside [] or {} are not separators.
_LIST_ENTRY = re.compile(r"(?:\\.|\[(?:\\.|[^]\\])*]|\{[^}]*}|[^,])+")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def narrow(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to ``data_type``, returning null if it is invalid or out of range."""
    result = value.try_cast(data_type)
    return (
        finite_or_null(result)
        if isinstance(data_type, (FloatType, DoubleType))
        else result
    )


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid input instead of raising.

    ASCII whitespace around numbers and timestamps is ignored, and fractional seconds are truncated.
    """
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return narrow(
                F.regexp_extract(text, rf"\A\s*+{pattern}\s*+\z", 1), data_type
            )
    return narrow(text, data_type)


def matches_include_list(name: Column, include_list: str | None) -> Column:
    """Check whether ``name`` fully matches one of the comma-separated regular expressions.

    Matching is ASCII case-insensitive. An unset or blank list matches everything.
    """
    entries = [entry.strip() for entry in _LIST_ENTRY.findall(include_list or "")]
    pattern = "|".join(f"(?:{entry})" for entry in entries if entry)
    return name.rlike(rf"(?i)\A(?:{pattern})\z") if pattern else F.lit(True)
