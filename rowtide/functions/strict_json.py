"""Strict, standards-compliant JSON parsing.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value,
and coerces any value to text for a string field. That would let rows from malformed messages into
a replica.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flawed",
}


def _parse_with_checksum(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as the first element of an array whose second element holds its checksum.

    The checksum is parsed as the second element only if the text is exactly one JSON value.
    """
    item_schema = StructType([*schema.fields, StructField("_seal", LongType())])
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("_flawed", StringType())
    )
    checksum = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"items":['), text, F.lit(',{"_seal":'), checksum, F.lit("}]}")
    )
    return F.from_json(wrapped_json, wrapper_schema, _OPTIONS)


def _checksum_matches(parsed: Column, text: Column) -> Column:
    return F.get(parsed["items"], 1)["_seal"] == F.xxhash64(text)


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse the JSON object in ``text`` with ``schema`` and add it as column ``name``.

    The column is null unless the text is a single well-formed object. A field with a type mismatch
    becomes null without affecting the others. Declare string fields as variants and read them with
    :func:`string_value`.
    """
    parsed = F.col("_parsed")
    # Reparse corrupt records with an empty schema to tell syntax errors from type mismatches.
    well_formed = parsed["_flawed"].isNull() | _checksum_matches(
        _parse_with_checksum(text, StructType()), text
    )
    value = F.when(
        _checksum_matches(parsed, text) & well_formed, F.get(parsed["items"], 0)
    )
    df = df.withColumn("_parsed", _parse_with_checksum(text, schema))
    return df.withColumn(name, value).drop("_parsed")


def string_value(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))


def has_member(text: Column, key: str) -> Column:
    """Check whether the JSON object in ``text`` has the ASCII ``key``, even with a null value."""
    may_contain_key = text.contains(f'"{key}"') | text.contains("\\u00")
    return may_contain_key & F.array_contains(F.json_object_keys(text), key)


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string and key with a space so 7 and "7" stay distinct when read as text.

    A space is inserted after every quote. The parser ignores it after a closing quote, and
    :func:`untag` removes it after an escaped quote.
    """
    # Normalize Unicode-escaped quotes, without mistaking an escaped backslash for the start of one.
    backslashes_encoded = F.replace(text, F.lit(r"\\"), F.lit(r"\u005c"))
    quotes_normalized = F.replace(backslashes_encoded, F.lit(r"\u0022"), F.lit(r"\""))
    normalized = F.when(text.contains(r"\u0022"), quotes_normalized).otherwise(text)
    return F.replace(normalized, F.lit('"'), F.lit('" '))


def untag(tagged_string: Column) -> Column:
    """Restore a string or key parsed from :func:`tag_strings` output to its original value."""
    return F.replace(F.substr(tagged_string, F.lit(2)), F.lit('" '), F.lit('"'))


def json_kind(tagged_value: Column) -> Column:
    """Return the JSON type of a value parsed as text from :func:`tag_strings` output."""
    first_char = F.substring(tagged_value, 1, 1)
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
