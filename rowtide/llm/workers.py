"""Helpers for running this package's Python code on executors over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rowtide.shipping import ship_library

# A task flushes its output batch once it reaches this many rows or this many bytes of text.
BATCH_ROWS = 10_000
BATCH_BYTES = 4 * 1024 * 1024
# Spark's defaults suit narrow rows. With full documents, a batch can use hundreds of megabytes
# off-heap, in the JVM and again in Python. Scalar UDFs respect only the row limit.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and apply any ``BATCH_SETTINGS`` not already set on the session.

    The settings are not restored, because the DataFrames that need them are evaluated lazily.
    """
    ship_library(spark)
    for name, value in BATCH_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def batched_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to the values of each row in a batch.

    Intended for functions over full documents, where per-row call overhead is negligible. ``func``
    should return structs as tuples.
    """
    prepare_workers(spark)
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(_iter_column_values, columns))), arrow_type)

    return F.arrow_udf(process_batch, data_type)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, holding one batch in memory at a time."""
    prepare_workers(df.sparkSession)
    schema = DataType.fromDDL(output_schema)
    row_type = to_arrow_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*map(_iter_column_values, batch.columns))
        )
        for output_rows in iter_batches(func(input_rows), BATCH_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, schema)


def iter_batches(rows: Iterable[tuple], max_bytes: int) -> Iterator[list[tuple]]:
    """Yield batches of rows, flushing after the row that reaches ``max_bytes`` or ``BATCH_ROWS``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if batch_bytes >= max_bytes or len(batch) >= BATCH_ROWS:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_column_values(column: pa.Array, step: int = 256) -> Iterator:
    """Yield a column's values, converting in slices to avoid holding a second copy of the batch."""
    for start in range(0, len(column), step):
        yield from column.slice(start, step).to_pylist()
