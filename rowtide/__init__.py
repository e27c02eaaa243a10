"""Activity ingestion and change data capture on Apache Spark."""

from rowtide.session import build_session
from rowtide.spec import TableSpec

__all__ = ["TableSpec", "build_session"]
