"""Distribute this package to executors so that tasks can import it without installation."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from watchtide.sources.files import Folder, process_scoped_name
from watchtide.sources.scratch import temporary_workspace

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to executors via the shared directory, once per application."""
    with _lock:
        if spark.sparkContext.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, temporary_workspace(spark, "code"))
        zip_name = process_scoped_name("modules.zip")
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri()}/{zip_name}")
        _shipped_app_ids.add(spark.sparkContext.applicationId)
