"""Database-style ingestion: type casting, constraint and primary key checks, and ID assignment."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from rowtide.functions.barrier import pushdown_barrier
from rowtide.functions.clock import floor_second
from rowtide.functions.text import finite_or_null, narrow, parse_text
from rowtide.operators.ordered import Order, running_count, scan_groups
from rowtide.operators.skew import lookup_join, salted_join
from rowtide.schemas import ACTIVITY
from rowtide.spec import TableSpec

LOADED = "loaded"


def conform_rows(
    df: DataFrame, schema: StructType, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Select ``keep`` and the columns of ``schema``, cast to their declared types.

    Unparseable, out-of-range and non-finite values become null, so that validation can reject
    the row instead of failing the job.
    """
    typed_cols = []
    for field in schema:
        is_string = isinstance(df.schema[field.name].dataType, StringType)
        cast_fn = parse_text if is_string else narrow
        typed_cols.append(cast_fn(F.col(field.name), field.dataType).alias(field.name))
    return df.select(*keep, *typed_cols)


def _violates_constraint(table: TableSpec, name: str) -> Column:
    field, value = table.schema[name], F.col(name)
    is_invalid = F.lit(False)
    if isinstance(field.dataType, (FloatType, DoubleType)):
        is_invalid = finite_or_null(value).isNull()
    if name in table.max_lengths:
        is_invalid = F.char_length(value) > table.max_lengths[name]
    return F.when(value.isNull(), not field.nullable).otherwise(is_invalid)


def constraint_violations(table: TableSpec, columns: Sequence[str]) -> Column:
    """Return the names of ``columns`` that violate a NOT NULL, length or finiteness constraint."""
    names = (F.when(_violates_constraint(table, name), F.lit(name)) for name in columns)
    # Unlike array_compact, these functions support whole-stage code generation.
    return F.array_remove(F.split(F.concat_ws(",", *names), ","), "")


def validate_rows(df: DataFrame, table: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split typed rows into valid and rejected rows. Rejected rows list their ``violations``.

    The primary key is not checked, since it may not have been assigned yet.
    """
    validated = df.withColumn(
        "violations", pushdown_barrier(constraint_violations(table, table.fields))
    )
    is_valid = F.size("violations") == 0
    return validated.filter(is_valid).drop("violations"), validated.filter(~is_valid)


def check_primary_key(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return null or duplicate key values, with ``n_rows`` and any extra aggregates."""
    has_null = reduce(or_, (F.col(name).isNull() for name in key_cols))
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("n_rows"), *extra_aggs)
    return key_counts.filter(has_null | (F.col("n_rows") > 1))


def assign_ids(
    df: DataFrame,
    order_by: Order,
    start: int = 1,
    id_col: str = "id",
    like: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive IDs from ``start``, like an auto-increment key.

    ``order_by`` must define a total order. IDs are computed in parallel slices and do not depend
    on the input partitioning. For ``like``, see :func:`scan_groups`.
    """
    numbered = scan_groups(df, [], order_by, {id_col: running_count()}, like=like)
    return numbered.withColumn(id_col, F.col(id_col) + (start - 1))


def get_max_id(df: DataFrame, id_col: str = "id") -> int | None:
    """Return the maximum value of an auto-increment key, or None for an empty table."""
    return df.agg(F.max(id_col)).first()[0]


def stamp_event_time(
    actions: DataFrame, sources: Sequence[str] = ("occurred_at", "received_at")
) -> DataFrame:
    """Add ``event_time``: the first non-null column in ``sources``, truncated to the second.

    If ``sources`` is empty, use the current time in the session time zone.
    """
    event_time = F.coalesce(*sources) if sources else F.localtimestamp()
    return actions.withColumn("event_time", floor_second(event_time))


def attach_product(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich each action with its product's name and price, or nulls if not in the catalog."""
    products = catalog.select("product_id", "product_name", "product_price")
    enriched = lookup_join(actions, products, ["product_id"])
    return enriched.select(*actions.columns, "product_name", "product_price")


def prepare_actions(
    actions: DataFrame, catalog: DataFrame, first_id: int
) -> tuple[DataFrame, DataFrame]:
    """Split raw actions into activity log rows, with IDs from ``first_id``, and rejected actions.

    Both outputs retain ``action_no``, which determines the order of the IDs.
    """
    enriched = stamp_event_time(attach_product(actions, catalog))
    typed = conform_rows(enriched, ACTIVITY.image_type, keep=["action_no"])
    valid, rejected = validate_rows(typed, ACTIVITY)
    numbered = assign_ids(valid, ["action_no"], first_id, like=actions)
    return numbered.select("action_no", *ACTIVITY.columns), rejected


def conform_lines(lines: DataFrame, table: TableSpec) -> DataFrame:
    """Cast a text export to the table schema, keeping ``line_no`` and the original ``raw`` text."""
    return conform_rows(
        lines, table.schema, ["line_no", F.struct(*table.columns).alias("raw")]
    )


def classify_load_outcomes(
    lines: DataFrame, existing: DataFrame, table: TableSpec
) -> DataFrame:
    """Cast an export's lines and add the ``outcome`` of appending each one to ``existing``.

    Outcomes, in order of precedence: ``invalid``, ``id_taken`` (key conflicts with an existing
    row), ``id_repeated`` (key duplicates an earlier valid line) and ``loaded``.
    """
    key_cols = list(table.key)
    typed = conform_lines(lines, table)
    is_valid = F.size(constraint_violations(table, table.columns)) == 0
    validated = typed.withColumn("_valid", pushdown_barrier(is_valid))
    first_lines = (
        validated.filter("_valid")
        .groupBy(*key_cols)
        .agg(F.min("line_no").alias("_first_line"))
    )
    key_status = first_lines.join(
        existing.select(*key_cols, F.lit(True).alias("_taken")), key_cols, "left"
    )
    outcome = (
        F.when(~F.col("_valid"), "invalid")
        .when(F.col("_taken"), "id_taken")
        .when(F.col("line_no") > F.col("_first_line"), "id_repeated")
        .otherwise(LOADED)
    )
    joined = salted_join(validated, key_status, key_cols, like=typed)
    return joined.select(*typed.columns, outcome.alias("outcome"))


def find_duplicate_rows(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``id, kept_id, n_copies`` for rows that duplicate a lower-ID row on all ``fields``."""
    contents = df.select("id", F.struct(*fields).alias("content"))
    groups = contents.groupBy("content").agg(
        F.min("id").alias("kept_id"), F.count("*").alias("n_copies")
    )
    duplicates = salted_join(
        contents, groups.filter(F.col("n_copies") > 1), ["content"], "inner"
    )
    return duplicates.filter(F.col("id") != F.col("kept_id")).select(
        "id", "kept_id", "n_copies"
    )
