"""Read from and append to Parquet and JDBC tables."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rowtide.files import SharedPath
from rowtide.session import empty_dataframe
from rowtide.sources.stored import StoredTable


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed over JDBC.

    Reads are split into ``connections`` range partitions on the integer column ``split_by``, and
    writes use at most that many connections. ``source_names`` maps Spark column names to database
    column names. ``options`` are passed through to Spark's JDBC source and may contain credentials.
    """

    url: str = field(repr=False)
    table: str
    split_by: str = "id"
    connections: int = 16
    source_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. The first and last partitions include rows outside the queried bounds."""
        bounds_query = f"SELECT MIN({self.split_by}) AS lo, MAX({self.split_by}) AS hi FROM {self.table}"
        lower, upper = self._load(spark, query=bounds_query).first()
        partition_options = {
            "partitionColumn": self.split_by,
            "lowerBound": str(lower),
            "upperBound": str(upper),
            "numPartitions": str(self.connections),
        }
        df = self._load(
            spark, dbtable=self.table, **({} if lower is None else partition_options)
        )
        return df.withColumnsRenamed(
            {db_name: name for name, db_name in self.source_names.items()}
        )

    def append(self, df: DataFrame) -> None:
        """Insert ``df`` in batches, with one transaction per task."""
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.options,
        }
        writer = df.withColumnsRenamed(dict(self.source_names)).write.format("jdbc")
        writer.options(url=self.url, dbtable=self.table, **options).mode(
            "append"
        ).save()

    def _load(self, spark: SparkSession, **overrides: str) -> DataFrame:
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.options,
            **overrides,
        }
        return spark.read.load(format="jdbc", url=self.url, **options)


# A Parquet file or directory, a StoredTable path, or a JDBC table.
Location = str | JdbcTable


def read_table(
    spark: SparkSession,
    source: Location,
    schema: StructType,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a full table and enforce its declared schema.

    By default, Spark fills columns missing from the source with nulls. This function raises an
    error instead, unless the column is listed in ``optional``.
    """
    if isinstance(source, JdbcTable):
        df = source.read(spark)
        source_columns = df.columns
    elif (stored_table := StoredTable(spark, source)).is_begun():
        df = stored_table.read()
        source_columns = df.columns
    else:
        df = spark.read.schema(schema).parquet(source)
        source_columns = _parquet_columns(spark, source) or df.columns
    missing_columns = _check_columns(source, source_columns, schema, optional)
    return df.withColumns(dict.fromkeys(missing_columns, F.lit(None))).to(
        schema.toNullable()
    )


def _check_columns(
    source: Location,
    source_columns: Collection[str],
    schema: StructType,
    optional: Collection[str],
) -> list[str]:
    """Raise if a required column is missing; otherwise return the missing optional columns."""
    present = {name.lower() for name in source_columns}
    missing = [name for name in schema.fieldNames() if name.lower() not in present]
    if missing_required := [name for name in missing if name not in optional]:
        raise ValueError(f"{source} lacks the declared columns {missing_required}")
    return missing


def _parquet_columns(spark: SparkSession, source: str) -> list[str] | None:
    """Return the column names inferred from a Parquet source, or None for an empty directory."""
    try:
        return spark.read.parquet(source).columns
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_table_if_present(
    spark: SparkSession, source: Location, schema: StructType
) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the path does not exist yet."""
    if isinstance(source, JdbcTable) or SharedPath(spark, source).exists():
        return read_table(spark, source, schema)
    return empty_dataframe(spark, schema)


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``df`` if it would leave most cores idle in expensive work such as JSON parsing.

    ``partition_cols`` should be high-cardinality columns. A large table already has more input
    partitions than there are cores, so it is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *partition_cols)
        if df.rdd.getNumPartitions() * 2 < cores
        else df
    )


def stream_table(
    spark: SparkSession,
    source: str,
    schema: StructType,
    optional: Collection[str] = (),
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Streaming version of :func:`read_table` that reads Parquet files as they land in a directory.

    A backlog is processed ``files_per_batch`` files at a time, so progress is checkpointed
    incrementally. A stored table can be streamed only if it is append-only, and may yield duplicates.
    """
    if source_columns := _parquet_columns(spark, source):
        _check_columns(source, source_columns, schema, optional)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source).select(*schema.fieldNames())


def append_rows(df: DataFrame, target: Location) -> None:
    """Append ``df`` to a table without upserting or deduplicating."""
    if isinstance(target, JdbcTable):
        target.append(df)
    elif (stored_table := StoredTable(df.sparkSession, target)).is_begun():
        stored_table.append(df)
    else:
        df.write.mode("append").parquet(target)


def append_stream(
    df: DataFrame, target: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Streaming version of :func:`append_rows` that writes to a Parquet directory exactly once."""
    trigger = (
        {"availableNow": True} if available_now else {"processingTime": "1 second"}
    )
    writer = df.writeStream.format("parquet").trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start(target)
