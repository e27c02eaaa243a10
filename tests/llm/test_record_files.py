"""Test that executor-side file writes are atomic on failure and idempotent on retry."""

from functools import partial

import pytest
from pyspark.errors import PythonException

from rowtide.llm.record_files import read_records, write_records
from rowtide.llm.workers import map_rows


def test_failed_or_retried_task_leaves_no_partial_or_duplicate_files(spark, tmp_path):
    def write_partition(folder_uri, fail_at, rows):
        def generate_records():
            for (number,) in rows:
                if number == fail_at:
                    raise OSError("staged crash")
                yield b"%02d" % number, (number,)

        for entries in write_records(
            folder_uri, ".bin", generate_records(), file_bytes=8
        ):
            yield from entries

    def run_job(fail_at=None):
        task = partial(write_partition, tmp_path.as_uri(), fail_at)
        schema = "file string, offset long, length long, number long"
        return map_rows(spark.range(10, numPartitions=1), task, schema).collect()

    def read_files():
        return [file.read_bytes() for file in sorted(tmp_path.glob("[!.]*"))]

    with pytest.raises(PythonException, match="staged crash"):
        run_job(fail_at=6)
    assert read_files() == [b"00010203"]
    index = run_job()
    assert run_job() == index and read_files() == [b"00010203", b"04050607", b"0809"]
    assert list(read_records(tmp_path.as_uri(), index[5:6])) == [(b"05", [5])]
