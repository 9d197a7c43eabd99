"""Making the package importable by the Python workers on the executors.

Jobs that run Python on executors (Arrow-batched UDFs, ``mapInPandas``,
``applyInPandas``) refer to functions of this package, so the workers must be
able to import it.  When the package is not installed on the executors,
``ship_package`` zips it once on the driver and registers the archive with
``SparkContext.addPyFile``, which distributes it to every executor (the same
mechanism as ``--py-files``).
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Register this package with the session's SparkContext once."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="servicerlake-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "servicerlake"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
