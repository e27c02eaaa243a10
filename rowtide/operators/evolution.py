"""Schema evolution for captured tables.

The schema history records each table definition and the log position at which it takes effect.
"""

import re
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rowtide.functions.positions import log_file_sort_key
from rowtide.functions.search import (
    serialize_entry,
    search_sorted,
    sorted_array_literal,
)
from rowtide.functions.strict_json import with_json_object
from rowtide.operators.ordered import running_max, scan_groups, sort_key
from rowtide.operators.replay import get_latest_changes, exclude_deletes
from rowtide.schemas import TABLE_NAME
from rowtide.spec import TableSpec, is_usable_column_name

# Maximum number of schema history rows to send to every task.
MAX_SEARCHED_VERSIONS = 10_000

_COLUMN_SCHEMA = StructType().add("name", StringType()).add("type", StringType())
_DEFINITION_SCHEMA = StructType().add("columns", ArrayType(_COLUMN_SCHEMA))

# Maps database column types to Spark types. Decimals use their declared precision and scale, and
# values of any other type are kept as JSON text.
_SPARK_TYPES = {
    **dict.fromkeys(("bool", "boolean"), "boolean"),
    **dict.fromkeys(
        ("tinyint", "smallint", "mediumint", "int", "integer", "bigint"), "bigint"
    ),
    **dict.fromkeys(
        ("char", "varchar", "tinytext", "text", "mediumtext", "longtext"), "string"
    ),
    "float": "float",
    "double": "double",
    "real": "double",
    "year": "int",
    "date": "date",
    "datetime": "timestamp_ntz",
    "timestamp": "timestamp",
}
_DECIMAL_PATTERN = re.compile(
    r"(?:decimal|numeric)\b\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+))?)?"
)
_MAX_DECIMAL_PRECISION = 38


def resolve_schema(
    changes: DataFrame, history: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add each change's effective ``schema_version`` and any ``extra_columns`` from ``history``.

    Uses the table's latest definition at or before the change's log position, breaking ties by
    highest version, or null if there is none. A small history is sent to every task and searched
    there to avoid shuffling the changes; a larger one is merged with them in log order.
    """
    position_key = sort_key([log_file_sort_key(F.col("log_file")), "log_pos"])
    definition = F.struct(position_key.alias("start"), "schema_version", *extra_columns)
    versions = history.select(*TABLE_NAME, definition.alias("_definition")).distinct()
    with_position = changes.withColumn("_place_in_log", position_key)
    as_of_join = (
        _as_of_join_by_search
        if history.count() <= MAX_SEARCHED_VERSIONS
        else _as_of_join_by_scan
    )
    version_columns = (
        F.col("_definition")[name].alias(name)
        for name in ("schema_version", *extra_columns)
    )
    return as_of_join(with_position, versions).select(
        *changes.columns, *version_columns
    )


def _as_of_join_by_search(changes: DataFrame, versions: DataFrame) -> DataFrame:
    table = F.struct(*TABLE_NAME)

    def build_search_key(position_column: str) -> Column:
        return F.struct(table.alias("table"), F.col(position_column).alias("place"))

    keyed_versions = versions.select(
        build_search_key("_definition.start").alias("start"), "_definition"
    )
    entries = [
        entry
        for (entry,) in keyed_versions.select(serialize_entry(F.struct("*"))).collect()
    ]
    sorted_versions = sorted_array_literal(entries, keyed_versions.schema)
    insertion_index = search_sorted(
        build_search_key("_place_in_log"), sorted_versions["start"], len(entries)
    )
    effective_definition = F.when(
        F.col("_latest.start.table") == table, F.col("_latest._definition")
    )
    with_latest = changes.withColumn(
        "_latest", F.get(sorted_versions, insertion_index - 1)
    )
    return with_latest.withColumn("_definition", effective_definition)


def _as_of_join_by_scan(changes: DataFrame, versions: DataFrame) -> DataFrame:
    keyed_versions = versions.withColumn("_place_in_log", F.col("_definition.start"))
    is_change = F.col("_definition").isNull()
    with_latest = scan_groups(
        changes.unionByName(keyed_versions, allowMissingColumns=True),
        TABLE_NAME,
        # Snapshot rows all share one log position; the hash lets them be split into slices too.
        ["_place_in_log", is_change, F.hash(*changes.columns)],
        {"_latest": running_max("_definition")},
    )
    return with_latest.filter(is_change).withColumn("_definition", F.col("_latest"))


def _with_listed_columns(history: DataFrame, table: TableSpec) -> DataFrame:
    """Return the table's schema versions with their columns in ``listed`` (null if unparseable)."""
    table_history = history.filter(
        (F.col("db_name") == table.database) & (F.col("table_name") == table.name)
    )
    parsed = with_json_object(
        table_history, "_json", F.col("schema_json"), _DEFINITION_SCHEMA
    )
    return parsed.withColumn("listed", F.col("_json.columns")).drop("_json")


def merge_schema_versions(history: DataFrame, table: TableSpec) -> TableSpec:
    """Extend ``table`` with the extra columns from all schema versions, using their latest types.

    Names that Spark cannot use directly are aliased: ``utm-source`` becomes ``utm_source``, and
    reserved or conflicting names, such as ``seq``, get trailing underscores.
    """
    version_columns = _with_listed_columns(history, table).select(
        "schema_version", F.inline("listed")
    )
    by_name = version_columns.filter(F.col("name").isNotNull()).groupBy("name")
    latest_types = dict(by_name.agg(F.max_by("type", "schema_version")).collect())
    new_names = latest_types.keys() - {
        table.source_name(name) for name in table.columns
    }
    aliases: dict[str, str] = {}
    # Assign usable names first so that a generated alias cannot take one of them.
    for name in sorted(
        new_names, key=lambda name: (not is_usable_column_name(name), name)
    ):
        aliases[name] = _unique_alias(name, [*table.columns, *aliases.values()])
    columns = (
        StructField(aliases[name], _spark_type(latest_types[name]))
        for name in sorted(new_names)
    )
    renamed = {alias: name for name, alias in aliases.items() if alias != name}
    return replace(
        table.with_columns(*columns), source_names={**table.source_names, **renamed}
    )


def _unique_alias(name: str, existing_names: Collection[str]) -> str:
    alias = (
        name
        if is_usable_column_name(name)
        else re.sub(r"\W", "_", name, flags=re.ASCII)
    )
    if not alias[:1].isalpha():
        alias = f"column_{alias}"
    while not is_usable_column_name(alias) or alias.lower() in map(
        str.lower, existing_names
    ):
        alias += "_"
    return alias


def _spark_type(type_name: str | None) -> DataType:
    source_type = (type_name or "").strip().lower()
    if source_type.startswith("bigint") and "unsigned" in source_type:
        source_type = "decimal(20)"
    if decimal_match := _DECIMAL_PATTERN.match(source_type):
        precision = int(decimal_match[1] or 10)
        scale = int(decimal_match[2] or 0)
        if max(1, scale) <= precision <= _MAX_DECIMAL_PRECISION:
            return DataType.fromDDL(f"decimal({precision}, {scale})")
    return DataType.fromDDL(
        _SPARK_TYPES.get(re.match(r"[a-z]*", source_type)[0], "variant")
    )


def replay_all_versions(
    changes: DataFrame, history: DataFrame, table: TableSpec
) -> DataFrame:
    """Replay a table's decoded changes into its current rows, each with its ``schema_version``.

    A nullable column keeps its value only if it exists in the schema version under which the row
    was last written. Dropping a column therefore preserves older values, and undeclared fields are
    ignored.
    """
    name_columns = {"db_name": F.lit(table.database), "table_name": F.lit(table.name)}
    variant_columns = (
        column.name for column in table.schema if column.dataType == VariantType()
    )
    changes = changes.withColumns(
        {name: F.col(name).cast("string") for name in variant_columns}
    )
    rows = exclude_deletes(get_latest_changes(changes, table.key, table)).withColumns(
        name_columns
    )
    versions = _with_listed_columns(history, table).withColumn(
        "_names", F.col("listed.name")
    )
    nullable_columns = [name for name in table.fields if table.schema[name].nullable]
    masked_columns = {
        name: F.when(F.array_contains("_names", table.source_name(name)), F.col(name))
        for name in nullable_columns
    }
    resolved = resolve_schema(rows, versions, ["_names"])
    return resolved.withColumns(masked_columns).select(*table.columns, "schema_version")
