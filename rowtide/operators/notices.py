"""Build a history of table definitions from the schema change events on the schema topic.

Each event is JSON, with or without an envelope. The last entry of ``tableChanges`` is the new
table definition::

    {"source": {"db", "table", "file", "pos"},
     "tableChanges": [..., {"columns": [{"name", "type"}], "primary_key": ["id"]}]}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions.barrier import pushdown_barrier
from rowtide.functions.positions import log_file_sort_key
from rowtide.functions.strict_json import string_value
from rowtide.operators.decode import with_payload
from rowtide.operators.evolution import resolve_schema
from rowtide.operators.ordered import (
    last_per_group,
    lag_scan,
    running_count,
    scan_groups,
)
from rowtide.schemas import (
    TOPIC_PARTITION_OFFSET,
    PARTITION_OFFSET,
    SCHEMA_HISTORY,
    TABLE_NAME,
)

_SCHEMA_CHANGE_DDL = """source struct<db: variant, `table`: variant, file: variant, pos: bigint>,
    tableChanges variant"""
_DEFINITION_DDL = (
    "columns array<struct<name: string, type: string>>, primary_key array<string>"
)
_VERSION_KEY = [*TABLE_NAME, "schema_version"]


def decode_schema_changes(messages: DataFrame) -> DataFrame:
    """Decode each message's table, log position and ``schema_json``; set ``reason`` if invalid."""
    parsed = with_payload(
        messages, "notice", F.col("msg_value"), StructType.fromDDL(_SCHEMA_CHANGE_DDL)
    )
    source = F.col("notice.source")
    definition = F.try_element_at(
        _get_variant_array(F.col("notice.tableChanges"), "$"), F.lit(-1)
    )
    decoded = parsed.withColumns(
        {
            "db_name": string_value(source["db"]),
            "table_name": string_value(source["table"]),
            "log_file": string_value(source["file"]),
            "log_pos": source["pos"],
            "definition": definition,
        }
    )
    has_source = (
        F.col("log_file").rlike(r"[0-9]\z")
        & F.concat(*TABLE_NAME, "log_pos").isNotNull()
    )
    reason = (
        F.when(F.isnull("notice"), "bad_json")
        .when(~has_source.eqNullSafe(True), "bad_source")
        .when(
            ~_is_valid_definition(F.col("definition")).eqNullSafe(True),
            "bad_definition",
        )
    )
    return decoded.select(
        *TOPIC_PARTITION_OFFSET,
        *TABLE_NAME,
        *("log_file", "log_pos", "msg_key", "msg_value"),
        F.to_json("definition").alias("schema_json"),
        pushdown_barrier(reason).alias("reason"),
    )


def _get_variant_array(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "array<variant>")


def _is_valid_definition(value: Column) -> Column:
    def is_string(item: Column, path: str = "$") -> Column:
        return string_value(F.try_variant_get(item, path, "variant")).isNotNull()

    columns = _get_variant_array(value, "$.columns")
    primary_key = _get_variant_array(value, "$.primary_key")
    has_valid_columns = F.forall(
        columns, lambda item: is_string(item, "$.name") & is_string(item, "$.type")
    )
    return has_valid_columns & F.forall(primary_key, lambda name: is_string(name))


def assign_schema_versions(schema_changes: DataFrame) -> DataFrame:
    """Version valid schema changes per table, keeping the latest message at each log position."""
    sortable = schema_changes.withColumn(
        "file_order", log_file_sort_key(F.col("log_file"))
    ).drop("msg_value")
    position_cols = ["file_order", "log_pos"]
    deduplicated = last_per_group(
        sortable, [*TABLE_NAME, *position_cols], PARTITION_OFFSET
    )
    numbered = scan_groups(
        deduplicated,
        TABLE_NAME,
        position_cols,
        {"number": running_count()},
        like=sortable,
    )
    versions = numbered.withColumn("schema_version", F.col("number").cast("int"))
    return versions.select(*SCHEMA_HISTORY.fieldNames())


def describe_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each schema version's columns, added and dropped columns, and row change count."""
    parsed = history.withColumn("listed", F.from_json("schema_json", _DEFINITION_DDL))
    column_names = F.col("listed.columns.name")
    with_previous = scan_groups(
        parsed, TABLE_NAME, ["schema_version"], {"earlier": lag_scan(column_names)}
    )
    previous_names = F.coalesce("earlier", F.array())

    def array_difference(left: Column, right: Column) -> Column:
        return F.filter(left, lambda name: ~F.array_contains(right, name))

    distinct_changes = changes.drop("before_row", "after_row", "changed_at").distinct()
    change_counts = (
        resolve_schema(distinct_changes, history).groupBy(_VERSION_KEY).count()
    )
    return with_previous.join(change_counts, _VERSION_KEY, "left").select(
        *_VERSION_KEY,
        "log_file",
        "log_pos",
        column_names.alias("column_names"),
        F.col("listed.columns.type").alias("column_types"),
        "listed.primary_key",
        array_difference(column_names, previous_names).alias("added_columns"),
        array_difference(previous_names, column_names).alias("dropped_columns"),
        F.zeroifnull("count").alias("n_changes"),
    )
