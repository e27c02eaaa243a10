"""Synthetic activity for load-testing capture and replication.

Values are derived from a hash of the seed and the row id. Unlike ``rand``, this is deterministic
regardless of partitioning or task retries, and produces the same rows in streaming and batch mode.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.clock import seconds, wall_clock
from rowtide.operators.ingest import assign_ids, conform_rows, constraint_violations
from rowtide.operators.skew import lookup_join
from rowtide.schemas import ACTIVITY, CATALOG, EVENT_TYPES
from rowtide.scratch import materialize


@dataclass(frozen=True)
class TrafficConfig:
    """Synthetic traffic settings. A row's event time is ``id - 1`` seconds after ``start``."""

    start: datetime = datetime(2024, 1, 1)
    seed: int = 0
    users: range = range(101, 201)
    event_types: tuple[str, ...] = EVENT_TYPES


def generate_activity(
    catalog: DataFrame, row_count: int, config: TrafficConfig
) -> DataFrame:
    """Generate rows with ids 1 to ``row_count``, or none if the catalog has no valid products."""
    return _generate_rows(catalog.sparkSession.range(1, row_count + 1), catalog, config)


def stream_activity(
    catalog: DataFrame, rows_per_second: int, config: TrafficConfig, paced: bool = True
) -> DataFrame:
    """Generate the same rows as :func:`generate_activity` as an unbounded stream.

    If ``paced`` is False, the stream is not rate-limited: each micro-batch has ``rows_per_second``
    rows.
    """
    reader = catalog.sparkSession.readStream
    if paced:
        reader = reader.format("rate").option("rowsPerSecond", rows_per_second)
    else:
        reader = reader.format("rate-micro-batch").option(
            "rowsPerBatch", rows_per_second
        )
    return _generate_rows(
        reader.load().select((F.col("value") + 1).alias("id")), catalog, config
    )


def _valid_products(catalog: DataFrame) -> DataFrame:
    """Return the products that satisfy the activity table's constraints, indexed from 0."""
    columns = CATALOG.fieldNames()
    conformed = conform_rows(
        catalog, StructType([ACTIVITY.schema[name] for name in columns])
    )
    valid_rows = conformed.filter(F.size(constraint_violations(ACTIVITY, columns)) == 0)
    return materialize(
        assign_ids(valid_rows, ["product_id"], 0, "product_no"), "products"
    )


def _generate_rows(
    ids: DataFrame, catalog: DataFrame, config: TrafficConfig
) -> DataFrame:
    def sample_index(salt: str, n_choices: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(config.seed), F.lit(salt), "id"), F.lit(n_choices)
        )

    products = _valid_products(catalog)
    users = config.users
    event_types = list(config.event_types)
    events = ids.select(
        "id",
        (users.start + users.step * sample_index("user", len(users))).alias("user_id"),
        sample_index("product", max(products.count(), 1)).alias("product_no"),
        F.get(
            F.lit(event_types), sample_index("type", len(event_types)).cast("int")
        ).alias("event_type"),
        (wall_clock(config.start) + seconds(F.col("id") - 1)).alias("event_time"),
    )
    return lookup_join(events, products, ["product_no"], "inner").select(
        *ACTIVITY.columns
    )
