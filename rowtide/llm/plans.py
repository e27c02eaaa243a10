"""Corpus pipelines over a directory of tables, exposed as functions of ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.decontaminate import find_contamination
from rowtide.llm.language import identify_languages, train_language_model
from rowtide.llm.licenses import distinct_labels, scan_licenses
from rowtide.llm.mixing import Mix, mix_sources
from rowtide.llm.near_duplicates import find_near_duplicates
from rowtide.llm.quality import score_quality
from rowtide.llm.repeated_lines import remove_repeated_lines
from rowtide.llm.repeated_spans import remove_repeated_spans
from rowtide.llm.token_store import TokenStore, write_tokens
from rowtide.llm.warc import write_archive
from rowtide.scratch import scratch_folder
from rowtide.sources.tables import ensure_parallelism

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# Training mix settings: a weight pattern applied to the sorted sources, a total size of 1.5 times
# the corpus, and at most two epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2

_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a table from ``data_dir``, repartitioning a corpus too small to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    return ensure_parallelism(df, _ID_COLUMNS[table]) if table in _ID_COLUMNS else df


def training_mix(docs: DataFrame) -> Mix:
    """Build the training mix using ``SOURCE_WEIGHTS``."""
    return mix_sources(docs, SOURCE_WEIGHTS, TOTAL_SHARE, MAX_EPOCHS)


def store_tokens(docs: DataFrame, output_dir: str | None = None) -> TokenStore:
    """Write token ids using the tokenizer in ``$TOKENIZER_DIR``, by default to a scratch folder."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = output_dir or scratch_folder(docs.sparkSession, "tokens")
    return write_tokens(docs, folder, tokenizer_path, END_ID)


def token_checksums(store: TokenStore) -> DataFrame:
    """Read every frame and return each document's start, token count and CRC-32 of its ids."""
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return store.read().select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, read it back and return per-document checksums."""
    return token_checksums(store_tokens(read(spark, data_dir)))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 50+ bytes and return per-document counts and a kept-text digest."""
    return remove_repeated_spans(read(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(read(spark, data_dir))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = read(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read(spark, data_dir)).shares()


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, verbatim or with substituted values."""
    return find_contamination(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions and the licenses it names or quotes."""
    return scan_licenses(read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(distinct_labels(F.col("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and its quality filter result."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_columns = ("base_failed", "kept", "reason", "compression_ratio")
    return score_quality(read(spark, data_dir)).select(
        "doc_id", *count_columns, *result_columns
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read each record back through the merged index."""
    archive = write_archive(
        read(spark, data_dir, "pages"), scratch_folder(spark, "web-archive")
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return archive.read().select(*record_columns, "url_key", "part", "place")
