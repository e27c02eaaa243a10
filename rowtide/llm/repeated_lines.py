"""Corpus-wide deduplication of repeated line sequences.

Single lines repeat by chance, but three in a row indicate boilerplate or copied text. The unit of
comparison is therefore a sliding window of consecutive lines, as in Raffel et al., "Exploring the
Limits of Transfer Learning with a Unified Text-to-Text Transformer" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.barrier import pushdown_barrier
from rowtide.llm.documents import doc_id, text_or_empty
from rowtide.operators.skew import lookup_join
from rowtide.scratch import release_materialized, materialize

_WHITESPACE = " \t\x0b\x0c\r"
_MAX_ID = 2**63 - 1
_ROW_KEY_COLUMNS = ["rank", "variant"]


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove the lines of every window that occurred earlier, ordered by ``doc_id``, then line.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace.
    Windows overlap and are evaluated on the original input. Returns ``doc_id``, ``n_lines``,
    ``n_removed``, ``n_spans`` (maximal runs of removed lines) and the remaining ``text`` for every
    row. Blank lines are removed only if they fall inside a removed window.

    A null text stays null and, like an empty text, has no lines. Texts shorter than a window are
    kept, and runtime is linear in text length. Null ids sort last. Different texts with the same id
    are ordered by hash; exact duplicate rows count once and get the same result. Empty input
    returns no rows. Other columns are ignored.
    """
    lines = F.when(text_or_empty() == "", F.array()).otherwise(
        F.split(text_or_empty(), "\n")
    )
    doc_lines = docs.select(
        doc_id(),
        F.coalesce(doc_id(), F.lit(_MAX_ID)).alias("rank"),
        F.xxhash64(text_or_empty()).alias("variant"),
        F.col("text").isNotNull().alias("has_text"),
        pushdown_barrier(lines).alias("lines"),
    )
    windows = materialize(_hash_line_windows(doc_lines, window_lines), "line-windows")
    first_occurrences = materialize(
        _find_first_occurrences(windows), "repeated-windows"
    )
    matched = lookup_join(windows, first_occurrences, ["high", "low"], "inner")
    duplicates = matched.filter(
        F.struct(*_ROW_KEY_COLUMNS, "first") > F.col("earliest")
    )
    ranges = F.sort_array(F.collect_set(F.struct("first", "last")))
    covered_ranges = materialize(
        duplicates.groupBy(*_ROW_KEY_COLUMNS).agg(ranges.alias("covered")),
        "covered-lines",
    )
    release_materialized(windows, first_occurrences)
    return _remove_covered_lines(
        lookup_join(doc_lines, covered_ranges, _ROW_KEY_COLUMNS)
    )


def _hash_line_windows(doc_lines: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's row key, ``first`` and ``last`` line, and 128-bit hash as two longs."""

    def to_indexed_line(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(_WHITESPACE)).alias("content")
        )

    non_blank_lines = F.filter(
        F.transform("lines", to_indexed_line), lambda line: line["content"] != ""
    )
    num_windows = F.greatest(F.size("filled") - (window_lines - 1), F.lit(0))
    line_columns = [f"line{offset}" for offset in range(window_lines)]
    shifted = (
        F.slice("filled", offset + 1, num_windows).alias(name)
        for offset, name in enumerate(line_columns)
    )
    contents = [F.col(name)["content"] for name in line_columns]
    return (
        doc_lines.select(
            *_ROW_KEY_COLUMNS, pushdown_barrier(non_blank_lines).alias("filled")
        )
        .select(*_ROW_KEY_COLUMNS, F.inline(F.arrays_zip(*shifted)))
        .select(
            *_ROW_KEY_COLUMNS,
            F.col(line_columns[0])["number"].alias("first"),
            F.col(line_columns[-1])["number"].alias("last"),
            F.xxhash64(*contents).alias("high"),
            F.xxhash64(F.lit(1), *contents).alias("low"),
        )
    )


def _find_first_occurrences(windows: DataFrame) -> DataFrame:
    """Find each repeated window's first occurrence, with partial aggregation before the shuffle."""
    window_counts = windows.groupBy("high", "low").agg(
        F.min(F.struct(*_ROW_KEY_COLUMNS, "first")).alias("earliest"),
        F.count("*").alias("times"),
    )
    return window_counts.filter(F.col("times") > 1).drop("times")


def _remove_covered_lines(doc_lines: DataFrame) -> DataFrame:
    """Keep the lines outside the sorted ``covered`` ranges. Overlapping ranges leave no gap."""
    covered_ranges = F.coalesce("covered", F.array())
    gaps = F.zip_with(
        F.array_prepend(covered_ranges["last"], -1),
        F.array_append(covered_ranges["first"], F.size("lines")),
        lambda prev_end, next_start: F.slice(
            "lines", prev_end + 2, F.greatest(next_start - prev_end - 1, F.lit(0))
        ),
    )
    inner_gaps = F.slice("gaps", 2, F.greatest(F.size("gaps") - 2, F.lit(0)))
    num_span_breaks = F.size(F.filter(inner_gaps, lambda gap: F.size(gap) > 0))
    with_gaps = doc_lines.select(
        "doc_id",
        "has_text",
        F.size("lines").cast("long").alias("n_lines"),
        pushdown_barrier(gaps).alias("gaps"),
    )
    return with_gaps.select(
        "doc_id",
        "n_lines",
        (F.col("n_lines") - F.size(F.flatten("gaps"))).alias("n_removed"),
        F.when(F.size("gaps") > 1, num_span_breaks + 1)
        .otherwise(0)
        .cast("long")
        .alias("n_spans"),
        F.when(F.col("has_text"), F.array_join(F.flatten("gaps"), "\n")).alias("text"),
    )
