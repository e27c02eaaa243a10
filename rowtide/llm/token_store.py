"""Compressed on-disk storage for token ids, with random access by document.

Each document is a separate Zstandard frame. Short frames compress poorly, so all frames share a
dictionary trained on serialized id arrays. A store is a folder containing:

- ``frames/*.zst``: the frames of little-endian ids, in ascending order of ``doc_id``;
- ``dictionary``: the shared compression dictionary;
- ``index``: a Parquet table with the file, offset and length of each document's frame;
- ``manifest.json``: the id dtype, the end-of-document token id and the dictionary's SHA-256. It is
  written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.files import SharedPath
from rowtide.llm.documents import doc_id, text_or_empty
from rowtide.llm.encoder import shared_encoder
from rowtide.llm.record_files import create_output_folder, read_records, write_records
from rowtide.llm.workers import iter_batches, map_rows
from rowtide.operators.skew import lookup_join
from rowtide.scratch import release_materialized, materialize

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 * 1024
# Longer documents gain little from a dictionary, so they are excluded from training.
SHORT_DOCUMENT_BYTES = 8 * 1024
# Amount of text tokenized per batch.
ENCODING_BATCH_BYTES = 4 * 1024 * 1024
# Length of the text prefix used as a secondary range key to split a skewed id, such as null.
# The full text would give the same ordering, but make the partition bounds too large.
RANGE_KEY_BYTES = 256

_FRAMES_SCHEMA = "file string, offset long, length long, doc_id long, n_tokens long, tokens_before long"


@dataclass(frozen=True)
class _TokenSerializer:
    tokenizer_path: str
    end_id: int
    id_type: str

    def __call__(self, rows: Iterator[tuple]) -> Iterator[tuple[int | None, bytes]]:
        encoder = shared_encoder(self.tokenizer_path)
        end_token_bytes = np.array([self.end_id], self.id_type).tobytes()
        for batch in iter_batches(rows, ENCODING_BATCH_BYTES):
            document_ids, texts = zip(*batch)
            for document_id, token_ids in zip(document_ids, encoder.encode(texts)):
                yield document_id, token_ids.astype(
                    self.id_type
                ).tobytes() + end_token_bytes


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store written by :func:`write_tokens`."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``,
        and the ``file``, ``offset`` and ``length`` of its frame."""
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the given index entries (default: all).

        Only the requested frames are read. ``ids`` is binary: little-endian unsigned 32-bit
        integers. Raises an error on a corrupt frame or a dictionary checksum mismatch.
        """
        folder = SharedPath(self.spark, self.folder)
        manifest = json.loads((folder / "manifest.json").read_text())
        dictionary = (folder / "dictionary").read_bytes()
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The frames in {folder} were compressed with another dictionary"
            )
        selected_entries = self.index() if entries is None else entries
        return map_rows(
            selected_entries.select("file", "offset", "length", "doc_id", "start"),
            partial(
                _read_frames, (folder / "frames").uri(), dictionary, manifest["id_type"]
            ),
            "doc_id long, start long, ids binary",
        )


def write_tokens(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str,
    end_id: int,
    sample_size: int = 2000,
    file_bytes: int = 256 * 1024 * 1024,
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write the ids to a new folder, ``output_path``.

    ``tokenizer_path`` is a ``tokenizers`` file accessible from every node. The dictionary is
    trained on at most ``sample_size`` documents, which affects only the output size.

    Null or empty text is stored as just ``end_id``, and a very long text as a single frame. Null ids
    sort first. Rows with the same id are all stored, ordered by text. Empty input produces a store
    with no frames. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, output_path)
    (folder / "frames").make_folder()
    max_token_id = max(shared_encoder(tokenizer_path).id_count - 1, end_id)
    serializer = _TokenSerializer(
        tokenizer_path, end_id, "<u2" if max_token_id < 2**16 else "<u4"
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    utf8_bytes = F.make_valid_utf8("text").cast("binary").alias("text")
    sample = _sample_short_documents(texts, sample_size).select("doc_id", utf8_bytes)
    dictionary = _train_dictionary(
        map_rows(sample, serializer, "doc_id long, ids binary")
    )
    (folder / "dictionary").create_bytes(dictionary)

    # Sort before tokenizing, because range partitioning evaluates its input twice.
    text_prefix = F.substring(F.col("text").cast("binary"), 1, RANGE_KEY_BYTES)
    sorted_texts = texts.repartitionByRange("doc_id", text_prefix).sortWithinPartitions(
        "doc_id", "text"
    )
    write = partial(
        _write_frames, (folder / "frames").uri(), dictionary, serializer, file_bytes
    )
    frames = materialize(
        map_rows(sorted_texts.select("doc_id", utf8_bytes), write, _FRAMES_SCHEMA),
        "frames",
    )
    _build_index(frames).write.parquet(str(folder / "index"))
    release_materialized(frames)
    manifest = {
        "id_type": serializer.id_type,
        "end_id": end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    (folder / "manifest.json").create_text(json.dumps(manifest))
    return TokenStore(spark, output_path)


def _sample_short_documents(texts: DataFrame, sample_size: int) -> DataFrame:
    modulus = max(1, texts.count() // sample_size)
    sampled_docs = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(modulus)) == 0)
    short_docs = sampled_docs.filter(F.octet_length("text") <= SHORT_DOCUMENT_BYTES)
    return short_docs.orderBy(F.xxhash64("doc_id", "text")).limit(sample_size)


def _train_dictionary(serialized: DataFrame) -> bytes:
    samples = sorted(bytes(row["ids"]) for row in serialized.collect())
    if len(samples) < 100 or sum(map(len, samples)) < 2 * DICTIONARY_BYTES:
        # Not enough training data, so fall back to a Zstandard raw-content dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES].rjust(8, b"\0")
    trained = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
    )
    return trained.as_bytes()


def _write_frames(
    folder_uri: str,
    dictionary: bytes,
    serializer: _TokenSerializer,
    file_bytes: int,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    bytes_per_token = np.dtype(serializer.id_type).itemsize
    frames = (
        (
            compressor.compress(token_bytes),
            (document_id, len(token_bytes) // bytes_per_token),
        )
        for document_id, token_bytes in serializer(rows)
    )
    for entries in write_records(folder_uri, ".zst", frames, file_bytes):
        tokens_before = 0
        for *index_fields, n_tokens in entries:
            yield *index_fields, n_tokens, tokens_before
            tokens_before += n_tokens


def _build_index(frames: DataFrame) -> DataFrame:
    """Convert per-file token offsets to global offsets. The window runs over one row per file."""
    totals = frames.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_start = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    joined = lookup_join(
        frames, totals.select("file", file_start.alias("file_start")), ["file"]
    )
    start = (F.col("file_start") + F.col("tokens_before")).alias("start")
    return joined.select("doc_id", start, "n_tokens", "file", "offset", "length")


def _read_frames(
    folder_uri: str, dictionary: bytes, id_type: str, entries: Iterator[tuple]
) -> Iterator[tuple]:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for frame, metadata in read_records(folder_uri, entries):
        token_ids = np.frombuffer(decompressor.decompress(frame), id_type)
        yield *metadata, token_ids.astype("<u4").tobytes()
