"""Ordering of change events by their position in the database log.

Only the log position gives a reliable order. Timestamps have one-second resolution and are not
monotonic, and messages can arrive late or be duplicated.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

READ = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"

# Operations in tie-breaking order for changes at the same position.
OPS = (READ, INSERT, UPDATE, DELETE)

_LARGEST_FILE_NUMBER = 2**63 - 1


class LogPosition(NamedTuple):
    """A position in the database log."""

    log_file: str
    log_pos: int
    log_row: int = 0


def _extract_file_number(log_file: Column) -> Column:
    return F.regexp_extract(log_file, r"(?<![0-9])[0-9]++\z", 0)


def file_number(log_file: Column) -> Column:
    """Return the numeric suffix of a log file name, capped at the maximum signed 64-bit value."""
    fallback = F.when(log_file.isNotNull(), F.lit(_LARGEST_FILE_NUMBER))
    return F.coalesce(_extract_file_number(log_file).try_cast("long"), fallback)


def log_file_sort_key(log_file: Column) -> Column:
    """Return the file number as a length-prefixed string that sorts numerically at any length.

    Sorting by file name alone would put 1000000 before 999999.
    """
    digits = F.ltrim(_extract_file_number(log_file), F.lit("0"))
    return F.concat(F.lpad(F.hex(F.octet_length(digits)), 8, "0"), digits)


def position_order() -> list[Column]:
    """Return sort keys for the ``log_file``, ``log_pos`` and ``log_row`` columns."""
    return [log_file_sort_key(F.col("log_file")), F.col("log_pos"), F.col("log_row")]


def position_order_desc() -> list[Column]:
    """Return keys that reverse :func:`position_order` when sorted in ascending order."""
    file_key, *numeric_keys = position_order()
    hex_digits = "0123456789ABCDEF"
    return [
        F.translate(file_key, hex_digits, hex_digits[::-1]),
        *map(F.bitwise_not, numeric_keys),
    ]


def position() -> Column:
    """Return the :func:`position_order` keys as a single comparable struct."""
    file_key, log_pos, log_row = position_order()
    return F.struct(file_key.alias("file_no"), log_pos, log_row)


def is_after(start: LogPosition) -> Column:
    """Check whether a row's log position is strictly after ``start``."""
    lower_bound = F.struct(
        log_file_sort_key(F.lit(start.log_file)).alias("file_no"),
        F.lit(start.log_pos).cast("long").alias("log_pos"),
        F.lit(start.log_row).alias("log_row"),
    )
    return position() > lower_bound


def log_order() -> list[Column]:
    """Return sort keys that order a row's changes by log position, then by operation."""
    return [*position_order(), F.instr(F.lit("".join(OPS)), F.col("op"))]


def delivery_order() -> list[Column]:
    """Return :func:`log_order` keys for messages, breaking ties by partition and offset."""
    return [*log_order(), F.col("partition_no"), F.col("msg_offset")]
