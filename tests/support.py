"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from datetime import datetime
from math import isnan
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.operators import evolution, skew
from rowtide.schemas import ACTIVITY, change_schema

CHANGES = change_schema(ACTIVITY)
TOPIC = "shop.shop.user_activity_log"
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 7)
DST_GAP_TIME_MS = 1710037807000


def shrink_limits(monkeypatch):
    """Lower the size thresholds so small inputs exercise the code paths for large, skewed data."""
    monkeypatch.setattr(skew, "TASK_ROWS", 100)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 8)
    monkeypatch.setattr(skew, "SAMPLES_PER_SLICE", 4)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "TILE_ROWS", 2)
    monkeypatch.setattr(evolution, "MAX_SEARCHED_VERSIONS", 0)


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema.toNullable()))


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema.toNullable())


def write_parquet_file(directory, schema, rows) -> str:
    """Write a new Parquet file to a directory and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schema, rows), Path(directory) / f"{uuid4().hex}.parquet"
    )
    return str(directory)


def values(df, *columns):
    """Collect rows as sorted tuples, or as scalars if exactly one column is requested."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_row_image(**fields):
    defaults = {
        "user_id": 7,
        "product_id": 1,
        "product_name": "lamp",
        "product_price": 2.5,
    }
    return {**defaults, "event_type": "view", "event_time": DST_GAP_TIME, **fields}


def activity(row_id, **fields):
    return {"id": row_id, **make_row_image(**fields)}


def make_action(number, time=DST_GAP_TIME, **fields):
    defaults = {"user_id": 7, "product_id": 1, "event_type": "view"}
    return {
        "action_no": number,
        **defaults,
        "occurred_at": time,
        "received_at": time,
        **fields,
    }


def make_product(product_id, name="lamp", price=2.5):
    return {"product_id": product_id, "product_name": name, "product_price": price}


def make_row_change(row_id, op, pos, file=1, **columns):
    return {
        "id": row_id,
        "db_name": "shop",
        "table_name": "user_activity_log",
        "op": op,
        "before_row": make_row_image() if op in "ud" else None,
        "after_row": None if op == "d" else make_row_image(),
        "log_file": f"binlog.{file:06}",
        "log_pos": pos,
        "log_row": 0,
        "changed_at": DST_GAP_TIME,
        **columns,
    }


def make_envelope(row_id=1, op="c", pos=4, file=1, **fields):
    row = {"id": row_id, **make_row_image(), "timestamp": DST_GAP_TIME_MS, **fields}
    del row["event_time"]
    source = {
        "file": f"binlog.{file:06}",
        "pos": pos,
        "row": 0,
        "ts_ms": DST_GAP_TIME_MS,
    }
    before, after = (row, None) if op == "d" else (None, row)
    return {"before": before, "after": after, "source": source, "op": op}


def message(offset, value, **columns):
    """Build an archived message from an envelope dict, raw text or None."""
    text = json.dumps(value) if isinstance(value, dict) else value
    metadata = {"topic": TOPIC, "partition_no": 0, "msg_offset": offset}
    return {**metadata, "msg_value": text, "appended_at": DST_GAP_TIME, **columns}


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _to_comparable(value):
    if isinstance(value, float) and isnan(value):
        return "NaN"
    if isinstance(value, dict):
        return tuple((name, _to_comparable(item)) for name, item in value.items())
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are exactly equal as multisets of rows, treating NaNs as equal."""
    actual_counts, expected_counts = (
        Counter(map(_to_comparable, t.to_pylist())) for t in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}, missing: {missing[:3]}"


def get_max_partition_fraction(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
