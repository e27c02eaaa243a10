"""Executor-side reading and writing of files of concatenated binary records.

Each file is written under a hidden temporary name, then renamed to one that ends in its content
hash. A retried task therefore never exposes a partial file or modifies a file that an index already
references.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from rowtide.files import SharedPath

# Files are also capped by record count, since index entries stay in memory until a file is closed.
MAX_FILE_RECORDS = 250_000


def create_output_folder(spark: SparkSession, output_dir: str) -> SharedPath:
    """Create an archive's output folder. If it is not empty, raise and leave it unchanged."""
    folder = SharedPath(spark, output_dir)
    if folder.names():
        raise FileExistsError(f"{output_dir} is not empty")
    folder.make_folder()
    return folder


def write_records(
    folder_uri: str,
    suffix: str,
    records: Iterable[tuple[bytes, tuple]],
    file_bytes: int,
) -> Iterator[list[tuple]]:
    """Write a task's ``(record, metadata)`` pairs to files of about ``file_bytes`` bytes.

    Yields a list of ``(file, offset, length, *metadata)`` index entries for each completed file.
    File names sort by partition, then by record order.
    """
    filesystem, folder = _open_folder(folder_uri)
    records = iter(records)
    for file_index, first_record in enumerate(records):
        temp_path = f"{folder}/.{uuid4().hex}.draft"
        content_hash, entries, offset = hashlib.sha256(), [], 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for record, metadata in chain([first_record], records):
                stream.write(record)
                content_hash.update(record)
                entries.append((offset, len(record), *metadata))
                offset += len(record)
                if offset >= file_bytes or len(entries) >= MAX_FILE_RECORDS:
                    break
        partition_id = TaskContext.get().partitionId()
        file_name = (
            f"{partition_id:08}-{file_index:05}-{content_hash.hexdigest()[:16]}{suffix}"
        )
        filesystem.move(temp_path, f"{folder}/{file_name}")
        yield [(file_name, *entry) for entry in entries]


def read_records(
    folder_uri: str, entries: Iterable[tuple]
) -> Iterator[tuple[bytes, list]]:
    """Yield ``(record, metadata)`` for each ``(file, offset, length, *metadata)`` index entry."""
    filesystem, folder = _open_folder(folder_uri)
    for file_name, file_entries in groupby(entries, itemgetter(0)):
        with filesystem.open_input_file(f"{folder}/{file_name}") as stream:
            for _, offset, length, *metadata in file_entries:
                yield stream.read_at(length, offset), metadata


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
