"""Make this package importable in the executors' Python workers."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from onblock.sources.files import make_temporary_folder, qualified, write_bytes
from onblock.sources.scratch import new_scratch_folder

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIPPING_LOCK = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package to the executors via shared storage, once per application.

    Does nothing when running from an archive, which `--py-files` has already distributed.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc not in _SHIPPED_CONTEXTS and package_dir.is_dir():
            folder = qualified(spark, new_scratch_folder(spark, "code"))
            make_temporary_folder(spark, folder)
            write_bytes(
                spark, f"{folder}/onblock-modules.zip", _zip_package(package_dir)
            )
            sc.addPyFile(f"{folder}/onblock-modules.zip")
            _SHIPPED_CONTEXTS.add(sc)
