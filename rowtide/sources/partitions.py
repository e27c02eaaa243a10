"""Helpers for Hive-style ``column=value`` partition directories."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.files import SharedPath
from rowtide.session import empty_dataframe

# Partition column values, as strings.
Partition = tuple[str | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def row_partition_values(partition_by: Sequence[str]) -> Column:
    """Return an array column of each row's partition values.

    Empty strings become null, because Spark writes them to the null partition.
    """
    values = (F.nullif(F.col(name).cast("string"), F.lit("")) for name in partition_by)
    return F.array(*values).cast("array<string>")


def parse_partition_values(segments: Sequence[str]) -> Partition:
    """Parse partition values from ``column=value`` path segments."""
    values = (segment.partition("=")[2] for segment in segments)
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def list_partition_folders(
    root: SharedPath, partition_by: Sequence[str]
) -> list[tuple[str, ...]]:
    """Return the path segments of each leaf partition directory, relative to ``root``."""
    folders: list[tuple[str, ...]] = [()]
    for column in partition_by:
        folders = [
            (*parents, name)
            for parents in folders
            for name in (root / "/".join(parents)).names()
            if name.startswith(f"{column}=")
        ]
    return folders


def write_partitions(
    df: DataFrame, root: SharedPath, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Write ``df`` as Parquet to the new directory ``root``.

    ``rebalance`` reduces the file count per partition and splits partitions too large for one
    task. Disable it to avoid the shuffle when each task holds rows for only a few partitions.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.partitionBy(*partition_by).parquet(str(root))


def read_partitions(
    spark: SparkSession, root: SharedPath, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories under ``root``."""
    if not folders:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", str(root))
    return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
        *schema.fieldNames()
    )
