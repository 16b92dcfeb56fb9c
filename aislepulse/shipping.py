"""Distribute this package to the executors for the few jobs that run Python code on them."""

import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from aislepulse.folder import HadoopDirectory
from aislepulse.scratch import get_shared_dir

_ARCHIVE = "aislepulse-tasks.zip"
_SHIPPING_LOCK = Lock()


@cache
def ship_library(spark: SparkSession) -> None:
    """Make the library importable on every executor, including those added later."""
    package_dir = Path(__file__).parent
    with _SHIPPING_LOCK:
        # If the package is not a directory, it runs from an archive spark-submit already distributed.
        if package_dir.is_dir() and not any(
            _ARCHIVE in path for path in spark.sparkContext.listFiles
        ):
            staging_dir = HadoopDirectory(
                spark,
                HadoopDirectory(spark, get_shared_dir(spark)).make_temporary("library"),
            )
            staging_dir.put_if_absent(_ARCHIVE, _zip_package(package_dir))
            spark.sparkContext.addPyFile(f"{staging_dir.uri}/{_ARCHIVE}")


def _zip_package(package_dir: Path) -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
