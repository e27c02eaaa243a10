"""Source table specification used for validation, change capture and replay."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructField, StructType

# Metadata columns added alongside table columns in change and message DataFrames.
RESERVED_COLUMNS = frozenset("""
    db_name table_name op before_row after_row log_file log_pos log_row changed_at schema_version
    topic partition_no msg_offset msg_key msg_value appended_at tombstone seq rejected_as key_bucket
    version_no valid_from valid_to is_current closed_by closed_in
    """.split())


def is_usable_column_name(name: str) -> bool:
    """Return whether ``name`` needs no quoting and avoids reserved and internal column names."""
    return (
        name.isidentifier()
        and not name.startswith("_")
        and name.lower() not in RESERVED_COLUMNS
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, primary key and column constraints.

    A column declared with ``nullable=False`` is NOT NULL. ``max_lengths`` limits string column
    lengths, in code points. ``source_names`` maps Spark column names to their names in the database
    and in messages, where they differ; use it for columns that collide with ``RESERVED_COLUMNS``.
    ``auto_increment`` indicates that the key is a single auto-incrementing integer column.
    """

    database: str
    name: str
    schema: StructType
    key: tuple[str, ...]
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    source_names: Mapping[str, str] = field(default_factory=dict)
    auto_increment: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(f"Table {self.name} needs a primary key")
        unknown_columns = {*self.key, *self.max_lengths, *self.source_names} - set(
            self.columns
        )
        if unknown_columns:
            raise ValueError(
                f"Table {self.name} has no columns {sorted(unknown_columns)}"
            )
        invalid_names = [
            name for name in self.columns if not is_usable_column_name(name)
        ]
        if invalid_names:
            raise ValueError(
                f"Rename {invalid_names} of {self.name} and list them in source_names"
            )

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Build a spec from a JSON object of its attributes, with the schema as a DDL string."""
        attributes = json.loads(text)
        attributes["schema"] = StructType.fromDDL(attributes["schema"])
        attributes["key"] = tuple(attributes["key"])
        return cls(**attributes)

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return self.schema.fieldNames()

    @property
    def fields(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def image_type(self) -> StructType:
        """The struct type of a change's ``before_row`` and ``after_row`` images."""
        return StructType(
            [StructField(name, self.schema[name].dataType) for name in self.fields]
        )

    def source_name(self, column: str) -> str:
        """Return the name of ``column`` in the database and in messages."""
        return self.source_names.get(column, column)

    def topic(self, prefix: str) -> str:
        """Return the name of this table's change topic."""
        return f"{prefix}.{self.database}.{self.name}"

    def with_columns(self, *columns: StructField) -> TableSpec:
        """Return a copy of this spec with ``columns`` appended to the schema."""
        return replace(self, schema=StructType([*self.schema.fields, *columns]))
