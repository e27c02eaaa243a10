"""Detect benchmark contamination in a corpus, even when numbers, names and units were changed.

Documents and items are normalized to templates, and their sliding windows are joined by hash. A
template match counts only if its slots are filled consistently: the item's names and units must
map one-to-one to those in the document. Windows are also joined verbatim, which finds
case-insensitive copies and those with too few fixed words for a template match. Everything runs
inside the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.barrier import pushdown_barrier
from rowtide.llm.documents import row_key, text_or_empty, exclude_by_keys
from rowtide.llm.question_templates import (
    NAME,
    NUMBER,
    UNIT,
    template_word,
    extract_words,
)
from rowtide.operators.skew import lookup_join
from rowtide.scratch import release_materialized, materialize

# Texts are processed in overlapping segments of this many words to bound the row size.
SEGMENT_WORDS = 1024


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, min_words: int = 5
) -> DataFrame:
    """Flag whether each row of ``docs`` contains a passage from ``benchmark`` (item_id, text).

    A passage is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Items under ``min_words`` words are too generic and never match. Case and punctuation are
    ignored. Returns ``doc_id``, ``contaminated``, the sorted ``item_ids``, and the number of windows
    that matched verbatim (``n_verbatim``) or with substituted values (``n_reparameterised``).

    Null or empty texts on either side never match, and long texts are not truncated. Rows with a
    null or duplicate id are evaluated on their own text, and duplicate items count once. An item
    with a null id still flags a document but is not listed. An empty corpus returns no rows; an
    empty benchmark marks all documents as clean. Other columns are ignored.
    """
    leaks = _find_contaminated_rows(docs, benchmark, window_words, min_words)
    return lookup_join(docs.select(row_key()), leaks, ["row_key"]).select(
        "row_key.doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.zeroifnull("n_verbatim").alias("n_verbatim"),
        F.zeroifnull("n_reparameterised").alias("n_reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, min_words: int = 5
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_by_keys(
        docs, _find_contaminated_rows(docs, benchmark, window_words, min_words)
    )


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_words: int
) -> DataFrame:
    """Return one row for each contaminated ``row_key``."""
    if not 1 <= min_words <= window_words:
        raise ValueError("min_words must be between 1 and window_words")
    item_windows = materialize(
        _item_windows(benchmark, window_words, min_words), "benchmark-windows"
    )
    lengths = item_windows.agg(F.collect_set(F.size("item_words"))).first()[0] or [
        window_words
    ]
    matches = lookup_join(
        _document_windows(docs, sorted(lengths)), item_windows, ["key"], "inner"
    )
    leaks = (
        _find_leaked_passages(matches)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sum("n_verbatim").alias("n_verbatim"),
            F.sum("n_reparameterised").alias("n_reparameterised"),
        )
    )
    leaks = materialize(leaks, "leaks")
    release_materialized(item_windows)
    return leaks


def _explode_word_forms(df: DataFrame) -> DataFrame:
    """Lowercase ``written`` into ``words`` and explode each row into two: one with ``hashes`` of
    the literal words (form 0) and one with ``hashes`` of their template (form 1)."""
    literal_hashes = F.transform("words", lambda word: F.xxhash64(word))
    template_hashes = F.zip_with(
        "written", "words", lambda a, b: F.xxhash64(template_word(a, b))
    )
    lowercased_df = df.withColumn(
        "words", pushdown_barrier(F.transform("written", lambda w: F.lower(w)))
    )
    return lowercased_df.select(
        "*",
        F.posexplode(F.array(literal_hashes, template_hashes)).alias("form", "hashes"),
    )


def _item_windows(benchmark: DataFrame, window_words: int, min_words: int) -> DataFrame:
    """Return every benchmark item window with its join ``key``, in literal and template form."""
    items = benchmark.select(
        "item_id", extract_words(text_or_empty()).alias("written")
    ).distinct()
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    forms = _explode_word_forms(items.filter(F.size("written") >= min_words))

    def slice_window(column: str) -> Column:
        return F.slice(column, F.col("item_start"), length)

    windows = forms.withColumn("item_start", F.explode(starts)).select(
        F.xxhash64(slice_window("hashes")).alias("key"),
        "item_id",
        F.xxhash64("words").alias("item_variant"),
        "item_start",
        "form",
        slice_window("words").alias("item_words"),
        F.zip_with(slice_window("written"), slice_window("words"), template_word).alias(
            "kinds"
        ),
    )
    # A template that is mostly placeholders would match any table or list of names.
    num_slots = F.size(F.filter("kinds", lambda kind: kind.isin(NUMBER, NAME, UNIT)))
    is_selective = (num_slots > 0) & (2 * num_slots <= F.size("kinds"))
    return windows.filter((F.col("form") == 0) | is_selective).drop("form")


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return every document window with its join ``key``, for both forms and all ``lengths``."""
    texts = docs.select(
        row_key(), pushdown_barrier(extract_words(text_or_empty())).alias("all_words")
    )
    segments = F.transform(
        F.sequence(F.lit(0), F.size("all_words"), F.lit(SEGMENT_WORDS)),
        lambda offset: F.slice(
            "all_words", offset + 1, SEGMENT_WORDS + lengths[-1] - 1
        ),
    )
    forms = _explode_word_forms(
        texts.select("row_key", F.posexplode(segments).alias("segment", "written"))
    )
    last_start = F.least(F.size("words") - F.col("length") + 1, F.lit(SEGMENT_WORDS))
    starts = F.when(last_start >= 1, F.sequence(F.lit(1), last_start))
    return (
        forms.withColumn("length", F.explode(F.lit(lengths)))
        .withColumn("start", F.explode(starts))
        .select(
            F.xxhash64(F.slice("hashes", "start", "length")).alias("key"),
            "row_key",
            (F.col("segment") * SEGMENT_WORDS + F.col("start")).alias("doc_start"),
            F.slice("words", "start", "length").alias("doc_words"),
        )
    )


def _find_leaked_passages(matches: DataFrame) -> DataFrame:
    """Group matching windows by item-to-document alignment and filter out false positives.

    Each group has at most one window per word of the item.
    """
    is_verbatim = F.col("doc_words") == F.col("item_words")
    # Exclude numbers from the bindings, since two of an item's numbers may be equal by chance.
    bindings = F.filter(
        F.arrays_zip("kinds", "item_words", "doc_words"),
        lambda slot: slot["kinds"].isin(NAME, UNIT),
    )
    shift = (F.col("doc_start") - F.col("item_start")).alias("shift")
    passages = matches.groupBy("row_key", "item_id", "item_variant", shift).agg(
        F.size(F.collect_set(F.when(is_verbatim, F.col("item_start")))).alias(
            "n_verbatim"
        ),
        F.size(F.collect_set(F.when(~is_verbatim, F.col("item_start")))).alias(
            "n_altered"
        ),
        F.array_distinct(F.flatten(F.collect_set(bindings))).alias("bindings"),
    )
    num_item_values, num_doc_values = (
        F.size(F.array_distinct(f"bindings.{side}"))
        for side in ("item_words", "doc_words")
    )
    is_consistent = (num_item_values == F.size("bindings")) & (
        num_doc_values == F.size("bindings")
    )
    scored_passages = passages.withColumn(
        "n_reparameterised", F.when(is_consistent, F.col("n_altered")).otherwise(0)
    )
    return scored_passages.filter(F.col("n_verbatim") + F.col("n_reparameterised") > 0)
