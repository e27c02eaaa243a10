"""SparkSession helpers and default settings tuned for the jobs.

The settings do not affect results: every function also accepts an externally created session.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a small batch that is cached after a shuffle.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default codegen cache is too small to retain a micro-batch's classes for the next batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each application runs a single job, so its streams can share compiled code with the session.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for each column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "rowtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when using ``spark-submit``.

    ``settings`` override ``DEFAULT_SETTINGS``.
    """
    conf = SparkConf().setAppName(app_name)
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    null_cols = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(0).select(*null_cols).limit(0)
