"""WARC archives with a global index of each URL's capture history.

An archive is a folder of ``records/*.warc.gz`` and a Parquet table ``index``. Each task writes its
own pages and emits each file's captures as a sorted run. The runs are then merged into the index.
Payloads are shuffled only if the lookup table of duplicate payloads is too large to broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.files import SharedPath
from rowtide.llm.capture_index import RUNS_SCHEMA, merge_runs, url_key
from rowtide.llm.record_files import create_output_folder, read_records, write_records
from rowtide.llm.warc_records import Capture, build_record, parse_record
from rowtide.llm.workers import map_rows
from rowtide.operators.skew import lookup_join
from rowtide.scratch import release_materialized, materialize

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Records in the same byte range of this size are read by one task, in offset order.
READ_RANGE_BYTES = 4 * 1024 * 1024

_MAX_ID = 2**63 - 1
_RECORDS_SCHEMA = """part int, place long, url_key string, date string, page_id long, url string,
    record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"""


@dataclass(frozen=True)
class WebArchive:
    """Reader for an archive written by :func:`write_archive`."""

    spark: SparkSession
    folder: str

    def index(self) -> DataFrame:
        """Return each capture's ``url_key``, ``date``, ``page_id``, ``file``, ``offset`` and ``length``.

        Rows are stored sorted by the first three columns; ``part`` and ``place`` encode that order.
        """
        return self.spark.read.parquet(f"{self.folder}/index")

    def history(self, url: str) -> DataFrame:
        """Return a URL's index rows, oldest first. Parquet statistics prune the other parts."""
        return (
            self.index()
            .filter(F.col("url_key") == url_key(F.lit(url)))
            .orderBy("part", "place")
        )

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Parse the records for the given index entries (default: all) and verify their digests."""
        selected_entries = (self.index() if entries is None else entries).select(
            "file", "offset", "length", "part", "place", "url_key", "date"
        )
        # Index rows are much smaller than their records, so derive the task count from record size.
        num_ranges = (
            selected_entries.agg(F.sum("length")).first()[0] or 0
        ) // READ_RANGE_BYTES
        num_tasks = max(self.spark.sparkContext.defaultParallelism, num_ranges // 32)
        partitioned = selected_entries.repartition(
            num_tasks, "file", F.floor(F.col("offset") / READ_RANGE_BYTES)
        )
        read = partial(_read, SharedPath(self.spark, f"{self.folder}/records").uri())
        return map_rows(
            partitioned.sortWithinPartitions("file", "offset"), read, _RECORDS_SCHEMA
        )


def write_archive(
    pages: DataFrame,
    output_path: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1024**3,
    captures_per_part: int = 250_000,
) -> WebArchive:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder, ``output_path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id``
    gets a response record and the rest get revisit records that refer to it. ``fetched_at`` is the
    capture timestamp; timezone-naive values are treated as UTC. Each task merges about
    ``captures_per_part`` index rows in memory.

    Null html becomes an empty payload, and very long html is still a single record. A null URL is
    written as ``about:blank``, and a missing timestamp as ``UNKNOWN_DATE``. A null id is treated as
    the largest. Rows tied for a payload's smallest id are all responses. Empty input produces an
    archive with no records. Other columns are ignored.
    """
    folder = create_output_folder(pages.sparkSession, output_path)
    (folder / "records").make_folder()
    page_id = F.col("page_id").cast("long")
    url = F.col("url").cast("string")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    capture = F.struct(
        F.coalesce(page_id, F.lit(_MAX_ID)).alias("rank"),
        page_id.alias("page_id"),
        url.alias("url"),
        _warc_date(pages, fetched_at).alias("date"),
    )
    captures = pages.select(
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        capture.alias("capture"),
        payload.alias("payload"),
    )
    by_digest = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("capture").alias("original"), F.count("*").alias("times")
    )
    originals = materialize(
        originals.filter(F.col("times") > 1).drop("times"), "originals"
    )
    is_revisit = F.col("original.rank") < F.col("capture.rank")
    records = lookup_join(captures, originals, ["digest"]).select(
        url_key(F.col("capture.url")).alias("url_key"),
        "capture.*",
        "payload",
        F.when(is_revisit, F.col("original").dropFields("rank")).alias("original"),
    )
    write = partial(_write, (folder / "records").uri(), file_bytes)
    runs = materialize(
        map_rows(records, write, f"{RUNS_SCHEMA}, place_in_run int"), "capture-runs"
    )
    merge_runs(runs, captures_per_part).drop("rank").write.parquet(
        str(folder / "index")
    )
    release_materialized(originals, runs)
    return WebArchive(pages.sparkSession, output_path)


def _warc_date(pages: DataFrame, fetched_at: Column | None) -> Column:
    if fetched_at is None:
        return F.lit(UNKNOWN_DATE)
    if pages.select(fetched_at).dtypes[0][1] == "timestamp":
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        fetched_at = F.timestamp_add("SECOND", F.unix_seconds(fetched_at), epoch)
    timestamp_str = fetched_at.cast("timestamp_ntz").cast("string").substr(1, 19)
    iso_timestamp = F.concat(F.translate(timestamp_str, " ", "T"), F.lit("Z"))
    return F.coalesce(iso_timestamp, F.lit(UNKNOWN_DATE))


def _write(folder_uri: str, file_bytes: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Write a partition's pages and yield each file's captures as a sorted run."""
    records = (
        (
            build_record(
                Capture(page_id, url, date), payload, original and Capture(**original)
            ),
            (key, date, rank, page_id),
        )
        for key, rank, page_id, url, date, payload, original in rows
    )
    for entries in write_records(folder_uri, ".warc.gz", records, file_bytes):
        run = sorted(
            (key, date, rank, file, offset, length, page_id)
            for file, offset, length, key, date, rank, page_id in entries
        )
        for position, capture in enumerate(run):
            yield *capture, position


def _read(folder_uri: str, entries: Iterator[tuple]) -> Iterator[tuple]:
    for gzip_member, metadata in read_records(folder_uri, entries):
        yield *metadata, *parse_record(gzip_member)
