"""Distribute this library to the Python workers on the executors."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ledgermatch.sources import scratch

_PACKAGE_DIR = Path(__file__).resolve().parent
_lock = threading.Lock()
_distributed_to: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, whether or not it is installed on the executors.

    Does nothing if the library was loaded from an archive, since ``spark-submit`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _distributed_to or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_location = (
            scratch.create_app_dir(spark, "code") / f"{_PACKAGE_DIR.name}-tasks.zip"
        )
        zip_location.publish_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_location.absolute().path)
        _distributed_to.add(sc.applicationId)
