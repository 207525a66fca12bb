"""Making this library importable in the Python workers of every executor."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import railyard

_served: set[str] = set()


def share_library(spark: SparkSession) -> None:
    """Send the library's source files to the executors, once for each Spark application."""
    context = spark.sparkContext
    if context.applicationId in _served:
        return
    root = os.path.dirname(os.path.abspath(railyard.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="railyard-"), "railyard.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(root)))
    context.addPyFile(archive)
    _served.add(context.applicationId)
