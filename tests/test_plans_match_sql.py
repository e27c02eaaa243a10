"""Compare plans with their reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from rowtide.plans import sql
from rowtide.plans.registry import all_plans
from rowtide.plans.shop import TABLES
from tests.awkward import EdgeCaseShopGenerator
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    write_parquet_file,
    run_sql,
    shrink_limits,
)

PLANS = all_plans()
SQL_PLAN_NAMES = [name for name in PLANS if (files(sql) / f"{name}.sql").is_file()]
# These plans are compared on a subset of columns, since others (such as raw JSON or
# batch-dependent IDs) have no fixed expected value.
FIXED_SCHEMA_SQL_BY_PLAN = {
    "ingest_activity_stream": "valid_actions",
    "publish_snapshot": "snapshot_messages",
    "publish_changes": "published_changes",
    "approx_hot_keys": "frequent_change_values",
}
TESTED_PLAN_NAMES = [*SQL_PLAN_NAMES, *FIXED_SCHEMA_SQL_BY_PLAN]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def kind(request):
    return request.param


@pytest.fixture(scope="module")
def folder(kind, data_root, tmp_path_factory):
    if kind == "sample":
        return data_root / "sf0.001"
    data_dir = tmp_path_factory.mktemp(kind)
    if kind == "awkward":
        EdgeCaseShopGenerator(seed=1).write(data_dir)
    else:
        for table, schema in TABLES.items():
            write_parquet_file(data_dir / f"{table}.parquet", schema, [])
    return data_dir


@pytest.fixture(scope="module")
def runs(request, spark, kind, folder):
    """Run the selected plans and record the physical plan of each DataFrame written or returned.

    Plans run concurrently, since small Spark jobs spend most of their time waiting. Limits are
    lowered for the edge-case dataset to force hot-key splitting.
    """
    original_write = DataFrameWriter.parquet
    plan_nodes = []

    def record_plan(df):
        plan_nodes.extend(
            line.lstrip(" :+-*()0123456789")
            for line in get_physical_plan(df).splitlines()
        )
        return df

    def record_and_write(writer, path):
        record_plan(writer._df)
        original_write(writer, path)

    def run_plan(name):
        return record_plan(PLANS[name](spark, str(folder))).toArrow()

    selected_tests = {item.name for item in request.session.items}
    plan_names = [
        name
        for name in TESTED_PLAN_NAMES
        if f"test_rows[{kind}-{name}]" in selected_tests
    ] or TESTED_PLAN_NAMES
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        if kind == "awkward":
            shrink_limits(patch)
        return SimpleNamespace(
            results={name: pool.submit(run_plan, name) for name in plan_names},
            steps=plan_nodes,
        )


@pytest.mark.parametrize("name", TESTED_PLAN_NAMES)
def test_rows(kind, folder, runs, name):
    actual = runs.results[name].result()
    expected = run_sql(
        folder, sql.load_statement(FIXED_SCHEMA_SQL_BY_PLAN.get(name, name))
    )
    if name in SQL_PLAN_NAMES:
        assert actual.column_names == expected.column_names
    assert_same_rows(actual.select(expected.column_names), expected)
    assert expected.num_rows or kind != "awkward"


def test_physical_plans_avoid_cross_joins_python_udfs_and_repeated_json_parsing(runs):
    slow_operators = (
        "Cartesian",
        "BroadcastNestedLoop",
        "BatchEvalPython",
        "ArrowEvalPython",
    )
    assert runs.steps
    assert not [node for node in runs.steps if node.startswith(slow_operators)]
    assert not [
        node for node in runs.steps if node.startswith("Filter") and "from_json" in node
    ]
