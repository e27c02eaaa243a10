"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import analytics, audits, capture, ingest, models, replicate, streams

Plan = Callable[[SparkSession, str], DataFrame]


def all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in (ingest, capture, replicate, streams, audits, analytics, models)
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
