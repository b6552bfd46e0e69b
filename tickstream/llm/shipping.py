"""Makes this package importable in the Python workers of every executor."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per Spark application.

    Operators that run Python functions on the executors call this first, so that a job works
    wherever it was submitted from, without ``--py-files``.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    name = os.path.basename(_PACKAGE_DIR)
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-package-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, files in os.walk(_PACKAGE_DIR):
            for file in sorted(files):
                if file.endswith(".py"):
                    path = os.path.join(folder, file)
                    out.write(path, os.path.join(name, os.path.relpath(path, _PACKAGE_DIR)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
