"""Decode dates, timestamps and decimals using the logical types in a message's schema envelope.

JSON lacks these types, so producers encode them as numbers or bytes and declare the logical type
in the schema. The same column may use milliseconds in one message and microseconds in the next.
A logical type is identified by the last segment of its fully qualified name:

- ``Date``: days since the Unix epoch;
- ``Timestamp``, ``MicroTimestamp``: epoch milli- or microseconds, treating wall-clock time as UTC;
- ``Decimal``: a base64-encoded big-endian two's complement integer, divided by ``10 ** scale``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from rowtide.functions.barrier import pushdown_barrier
from rowtide.functions.clock import DAY, from_epoch_micros
from rowtide.functions.strict_json import string_value, with_json_object
from rowtide.schemas import MESSAGES

_SCHEMA = """fields array<struct<field: string,
    fields: array<struct<field: string, name: string, parameters: struct<scale: string>>>>>"""
_MICROS_PER_UNIT = {"Date": DAY * 10**6, "Timestamp": 1000, "MicroTimestamp": 1}


def decode_logical_types(
    messages: DataFrame, schema: StructType, image_field: str = "after"
) -> DataFrame:
    """Decode the columns in ``schema`` from each message's ``image_field``, without a shuffle.

    Adds three structs with one field per column: ``row`` (decoded values), ``sent`` (raw values as
    strings) and ``types`` (logical types). Null or missing fields decode to null. ``reason`` is
    ``bad_json`` if parsing fails, ``bad_image`` if the image is missing, and ``bad_value`` if a
    value does not fit its logical type or its column, including a temporal or decimal value with
    no declared logical type. Tombstones are excluded.
    """
    image_schema = StructType(
        [StructField(field.name, VariantType()) for field in schema]
    )
    envelope_schema = StructType().add("schema", StructType.fromDDL(_SCHEMA))
    envelope_schema = envelope_schema.add(
        "payload", StructType().add(image_field, image_schema)
    )
    non_tombstones = messages.filter(F.col("msg_value").isNotNull())
    parsed = with_json_object(
        non_tombstones, "message", F.col("msg_value"), envelope_schema
    )
    field_schemas = _find_field(F.col("message.schema.fields"), image_field)["fields"]

    def build_struct(value_fn) -> Column:
        return F.struct(*(value_fn(field.name).alias(field.name) for field in schema))

    def get_logical_type(name: str) -> Column:
        return F.substring_index(F.col("entries")[name]["name"], ".", -1)

    def decode_field(name: str) -> Column:
        scale = (
            F.col("entries")[name]["parameters"]["scale"]
            .try_cast("tinyint")
            .cast("int")
        )
        return _decode(
            F.col("image")[name], get_logical_type(name), scale, schema[name].dataType
        )

    decoded = parsed.select(
        *MESSAGES.fieldNames(),
        F.isnull("message").alias("unparsed"),
        F.col("message.payload")[image_field].alias("image"),
        pushdown_barrier(
            build_struct(lambda name: _find_field(field_schemas, name))
        ).alias("entries"),
    ).withColumns(
        {
            "row": build_struct(decode_field),
            "sent": build_struct(lambda name: F.col("image")[name].cast("string")),
            "types": build_struct(get_logical_type),
        }
    )
    decode_failures = (
        F.col("sent")[name].isNotNull() & F.col("row")[name].isNull()
        for name in schema.names
    )
    reason = (
        F.when(F.col("unparsed"), "bad_json")
        .when(F.isnull("image"), "bad_image")
        .when(F.array_max(F.array(*decode_failures)), "bad_value")
    )
    validated = decoded.withColumn("reason", pushdown_barrier(reason))
    return validated.drop("unparsed", "image", "entries")


def _find_field(fields: Column, name: str) -> Column:
    return F.get(F.filter(fields, lambda entry: entry["field"] == name), 0)


def _decode(
    value: Column, logical_type: Column, scale: Column, data_type: DataType
) -> Column:
    long_value = F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))
    if isinstance(data_type, (DateType, TimestampNTZType)):
        multipliers = (
            F.when(logical_type == name, micros)
            for name, micros in _MICROS_PER_UNIT.items()
        )
        return from_epoch_micros(
            F.try_multiply(long_value, F.coalesce(*multipliers))
        ).cast(data_type)
    if isinstance(data_type, DecimalType):
        unscaled_bytes = F.try_to_binary(string_value(value), F.lit("base64"))
        return F.when(
            logical_type == "Decimal", _decode_decimal(unscaled_bytes, scale, data_type)
        )
    if isinstance(data_type, IntegralType):
        return long_value.try_cast(data_type)
    if isinstance(data_type, StringType):
        return string_value(value)
    return F.when(string_value(value).isNull(), value.try_cast(data_type))


def _decode_decimal(
    unscaled_bytes: Column, scale: Column, data_type: DecimalType
) -> Column:
    """Decode a decimal; null if it exceeds 128 bits or does not fit ``data_type`` exactly."""

    def sign_extend(hex_digits: Column) -> Column:
        sign_digit = F.when(hex_digits >= "8", "F").otherwise("0")
        return F.when(
            F.length(hex_digits).between(2, 32), F.lpad(hex_digits, 32, sign_digit)
        )

    def parse_unscaled(hex_digits: Column) -> Column:
        high = F.conv(hex_digits.substr(1, 16), 16, -10).cast("decimal(19)")
        low = F.conv(hex_digits.substr(17, 16), 16, 10).cast("decimal(20)")
        shifted = F.try_multiply(high, F.lit(str(2**64)).cast("decimal(20)"))
        return F.try_add(shifted, low).cast("string")

    def apply_scale(unscaled: Column) -> Column:
        is_exact = F.right(unscaled, scale - data_type.scale).rlike("^0*$")
        return F.when(
            is_exact, F.concat(unscaled, F.lit("E"), -scale).try_cast(data_type)
        )

    # Wrap the value in an array so each step's input is evaluated once, not once per reference.
    value = F.array(F.hex(unscaled_bytes))
    for step in (sign_extend, parse_unscaled, apply_scale):
        value = F.transform(value, step)
    return value[0]
