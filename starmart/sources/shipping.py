"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from starmart.sources.files import Folder
from starmart.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_SHIP_LOCK = Lock()
_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to all executors through shared storage, once per application."""
    with _SHIP_LOCK:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, create_scratch_folder(spark, "code"))
        folder.add_bytes(f"{_PACKAGE_DIR.name}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_PACKAGE_DIR.name}.zip")
        _shipped_contexts.add(spark.sparkContext)
