"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import tarmac

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors once an application, as ``--py-files`` would.

    Functions that run in Python workers call this first, so a caller need not
    install the package on every machine. Spark copies the archive itself.
    """
    application = spark.sparkContext.applicationId
    folder = Path(tarmac.__file__).parent
    if application in _shipped or not folder.is_dir():
        return
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tarmac-code-')}/tarmac", "zip", folder.parent, folder.name)
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
