"""Make the library importable in Python workers that do not have it installed."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from muster.sources import files
from muster.sources.scratch import create_scratch_folder

_PACKAGE = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to current and future executors, once per application."""
    # When running from an archive, the package was already distributed at submit time.
    if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    zip_path = files.join(
        create_scratch_folder(spark), f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _shipped_contexts.add(spark.sparkContext)
