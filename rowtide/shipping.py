"""Distribute the library's code to the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from rowtide.files import SharedPath
from rowtide.scratch import scratch_folder

_shipped_applications: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the library was imported from an archive, spark-submit has already shipped it.
        if sc.applicationId in _shipped_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_path = SharedPath(spark, scratch_folder(spark, "library") + ".zip")
        zip_path.create_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.uri())
        _shipped_applications.add(sc.applicationId)
