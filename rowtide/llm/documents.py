"""Column expressions and key-based filters for corpus documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import fits_broadcast


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def text_digest() -> Column:
    """Return the text's 128-bit MD5 digest. 64 bits would risk collisions at a few billion texts."""
    return F.unhex(F.md5(text_bytes()))


def row_key() -> Column:
    """Return a key that distinguishes documents with duplicate ids. The struct makes joins null-safe."""
    return F.struct(doc_id(), text_digest().alias("digest")).alias("row_key")


def filter_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is in ``keys``, preserving all columns."""
    return _join_keys(docs, keys, "left_semi")


def exclude_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``row_key`` is not in ``keys``, preserving all columns."""
    return _join_keys(docs, keys, "left_anti")


def _join_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select("row_key")
    keyed_docs = docs.select(F.struct("*").alias("row"), row_key())
    lookup_df = F.broadcast(keys) if fits_broadcast(keys) else keys
    return keyed_docs.join(lookup_df, "row_key", how).select("row.*")
