"""DuckDB reference queries for the plans, written against views named after the shop's tables.

The queries favour clear correctness over performance, and the tests validate the plans against
them. A ``{{name}}`` placeholder expands to the named query as a subquery. If a plan returns columns
whose exact values are unspecified, such as raw JSON, its reference query omits them.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``name.sql`` and recursively expand its placeholders into subqueries."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)}}", lambda match: f"(\n{load_statement(match[1])})", template
    )
