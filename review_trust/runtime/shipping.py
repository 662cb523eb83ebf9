"""Makes this package importable by Python workers on machines where it is not installed."""

import threading
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to executors once, unless it already runs from a submitted archive.

    The archive is built in the application's `SparkFiles` folder. Spark serves it to all
    executors, including those added later, and deletes it when the application exits.
    """
    archive_path = Path(SparkFiles.get(f"{_PACKAGE_DIR.name}_sources.zip"))
    with _lock:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(archive_path, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                entry_name = source.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, source.read_bytes())
        spark.sparkContext.addPyFile(str(archive_path))
