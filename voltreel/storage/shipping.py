"""Distribute this package so Python workers can import it without installing it on executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from voltreel.storage.scratch import new_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's source files to current and future executors, once per application.

    Skipped if the package was imported from an archive, as ``spark-submit`` already shipped it.
    """
    sc = spark.sparkContext
    if sc in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    folder = new_scratch_folder(spark, "code")
    folder.write_bytes(_ARCHIVE_NAME, zip_buffer.getvalue())
    folder.remove_on_exit()
    sc.addPyFile(f"{folder.uri()}/{_ARCHIVE_NAME}")
    _SHIPPED_CONTEXTS.add(sc)
