"""Makes this package importable on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
_shipped: set[str] = set()


def ship(spark: SparkSession) -> None:
    """Adds the package to the session's Python files, once per application.

    Worker processes then import the operators' modules instead of receiving
    them by value, so what a module caches (vocabularies, encoded pieces) lasts
    from task to task.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    _shipped.add(app)
    name = os.path.basename(PACKAGE)
    path = os.path.join(tempfile.mkdtemp(prefix=f"{name}-py-"), f"{name}.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as bundle:
        for folder, _, files in os.walk(PACKAGE):
            for file in files:
                if file.endswith(".py"):
                    full = os.path.join(folder, file)
                    bundle.write(full, os.path.join(name, os.path.relpath(full, PACKAGE)))
    spark.sparkContext.addPyFile(path)
