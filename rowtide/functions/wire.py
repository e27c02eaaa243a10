"""Conversion of column values to and from the JSON wire format."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from rowtide.functions.clock import epoch_millis, from_epoch_millis
from rowtide.functions.strict_json import string_value
from rowtide.functions.text import finite_or_null

_TIMES = (TimestampNTZType, TimestampType, DateType)

# Maps Spark type names to the type names used in a message's embedded schema.
_SCHEMA_TYPE_NAMES = {
    "boolean": "boolean",
    "byte": "int8",
    "short": "int16",
    "integer": "int32",
    "long": "int64",
    "float": "double",
    "double": "double",
    "decimal": "double",
    "string": "string",
    "binary": "bytes",
    "date": "int64",
    "timestamp": "int64",
    "timestamp_ntz": "int64",
}


def to_wire(value: Column, data_type: DataType) -> Column:
    """Encode dates and timestamps as epoch milliseconds, and NaN and infinities as null."""
    if isinstance(data_type, TimestampType):
        return F.unix_millis(value)
    if isinstance(data_type, _TIMES):
        return epoch_millis(value.cast("timestamp_ntz"))
    if isinstance(data_type, (FloatType, DoubleType)):
        return finite_or_null(value.cast("double"))
    return value


def wire_type(data_type: DataType) -> DataType:
    """Return the type used to parse a JSON field before passing it to :func:`from_wire`."""
    if isinstance(data_type, _TIMES):
        return LongType()
    return VariantType() if isinstance(data_type, StringType) else data_type


def from_wire(value: Column, data_type: DataType) -> Column:
    """Decode a :func:`to_wire` value, returning null if it is invalid for ``data_type``."""
    if isinstance(data_type, TimestampType):
        return F.when(from_epoch_millis(value).isNotNull(), F.timestamp_millis(value))
    if isinstance(data_type, _TIMES):
        return from_epoch_millis(value).cast(data_type)
    if isinstance(data_type, (FloatType, DoubleType)):
        return finite_or_null(value)
    if isinstance(data_type, StringType):
        return string_value(value)
    return value


def describe_type(data_type: DataType, optional: bool = False) -> dict[str, Any]:
    """Build the embedded schema that lets consumers read a message without a schema registry."""
    if isinstance(data_type, StructType):
        fields = [
            {**describe_type(f.dataType, f.nullable), "field": f.name}
            for f in data_type
        ]
        return {"type": "struct", "fields": fields, "optional": optional}
    if isinstance(data_type, ArrayType):
        item_schema = describe_type(data_type.elementType, data_type.containsNull)
        return {"type": "array", "items": item_schema, "optional": optional}
    if data_type.typeName() not in _SCHEMA_TYPE_NAMES:
        raise TypeError(
            f"Messages cannot carry a column of type {data_type.simpleString()}"
        )
    return {"type": _SCHEMA_TYPE_NAMES[data_type.typeName()], "optional": optional}
