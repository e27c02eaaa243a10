"""Anonymise user ids that may no longer be retained, in both tables and message payloads."""

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rowtide.operators.decode import with_payload
from rowtide.operators.skew import lookup_join
from rowtide.shipping import ship_library

ANONYMOUS_USER = 0

_IMAGES = ("before", "after")
_DECODER = json.JSONDecoder()
_SEPARATORS = re.compile(r"[ \t\r\n,:]*")


def anonymise_rows(rows: DataFrame, retained_users: DataFrame) -> DataFrame:
    """Anonymise every ``user_id`` that is not in ``retained_users``, whose ids must be distinct."""
    flagged = _flag_users_to_anonymise(rows, "user_id", retained_users, "_forget")
    user_id = F.when(F.col("_forget"), ANONYMOUS_USER).otherwise(F.col("user_id"))
    return flagged.withColumn("user_id", user_id).select(*rows.columns)


def with_image_users(messages: DataFrame) -> DataFrame:
    """Add ``before_user_id`` and ``after_user_id``; null if the id is missing or not an integer."""
    user_schema = StructType([StructField("user_id", LongType())])
    payload_schema = StructType([StructField(image, user_schema) for image in _IMAGES])
    parsed = with_payload(messages, "_images", F.col("msg_value"), payload_schema)
    user_columns = {
        f"{image}_user_id": F.col("_images")[image]["user_id"] for image in _IMAGES
    }
    return parsed.withColumns(user_columns).drop("_images")


def anonymise_messages(messages: DataFrame, retained_users: DataFrame) -> DataFrame:
    """Anonymise the row images in valid messages from :func:`with_image_users`.

    Applies the same rule as :func:`anonymise_rows`. Only the digits of the ids change, and
    ``rewritten`` flags the modified messages. Re-serialising the JSON would reformat other numbers,
    so the ids are replaced directly in the raw text.
    """
    for image in _IMAGES:
        messages = _flag_users_to_anonymise(
            messages, f"{image}_user_id", retained_users, image
        )
    ship_library(messages.sparkSession)
    needs_rewrite = F.col("before") | F.col("after")
    rewrite_udf = F.pandas_udf(_anonymise_values, "string")
    value = F.coalesce(
        rewrite_udf(F.when(needs_rewrite, F.col("msg_value")), *_IMAGES), "msg_value"
    )
    result = messages.withColumns({"msg_value": value, "rewritten": needs_rewrite})
    return result.drop(*_IMAGES, *(f"{image}_user_id" for image in _IMAGES))


def _flag_users_to_anonymise(
    rows: DataFrame, user_column: str, retained_users: DataFrame, flag_column: str
) -> DataFrame:
    lookup = retained_users.select(
        F.col("user_id").alias(user_column), F.lit(False).alias(flag_column)
    )
    is_identifiable = F.coalesce(F.col(user_column) != ANONYMOUS_USER, F.lit(False))
    return lookup_join(rows, lookup, [user_column]).withColumn(
        flag_column, F.coalesce(flag_column, is_identifiable)
    )


def _anonymise_values(
    values: pd.Series, before: pd.Series, after: pd.Series
) -> pd.Series:
    rewritten = [
        (
            _anonymise_json(text, dict(zip(_IMAGES, flags)))
            if isinstance(text, str)
            else None
        )
        for text, *flags in zip(values, before, after)
    ]
    return pd.Series(rewritten, dtype=object)


def _anonymise_json(text: str, should_anonymise: dict[str, bool]) -> str:
    root_start = text.index("{")
    payload_starts = [
        start
        for name, _, start, _ in _iter_json_members(text, root_start)
        if name == "payload"
    ]
    spans = [
        (start, end)
        for envelope_start in payload_starts or [root_start]
        for image, _, image_start, _ in _iter_json_members(text, envelope_start)
        if should_anonymise.get(image)
        for name, value, start, end in _iter_json_members(text, image_start)
        if name == "user_id" and type(value) is int
    ]
    for start, end in reversed(spans):
        text = f"{text[:start]}{ANONYMOUS_USER}{text[end:]}"
    return text


def _iter_json_members(text: str, start: int) -> Iterator[tuple[str, object, int, int]]:
    """Yield each member's name, value and value offsets, if a JSON object begins at ``start``."""
    if text[start] != "{":
        return
    offset = _SEPARATORS.match(text, start + 1).end()
    while text[offset] != "}":
        name, offset = _DECODER.raw_decode(text, offset)
        value_start = _SEPARATORS.match(text, offset).end()
        value, value_end = _DECODER.raw_decode(text, value_start)
        yield name, value, value_start, value_end
        offset = _SEPARATORS.match(text, value_end).end()
