"""Helpers for Python code running on executors: package distribution, Arrow batch sizing and file access."""

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from fleetmeter.filesystem import FileSystem
from fleetmeter.workspace import run_folder

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_QUALIFIED_PATH_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_ARROW_BATCH_BYTES = 2**22

_PACKAGE_ARCHIVE_NAME = "fleetmeter-tasks.zip"
_ship_package_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    with _ship_package_lock:
        if any(
            name.endswith(_PACKAGE_ARCHIVE_NAME)
            for name in spark.sparkContext.listFiles
        ):
            return
        package_root = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_root.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_root.parent).as_posix(),
                    module_path.read_bytes(),
                )
        hadoop_fs = FileSystem(spark)
        archive_path = hadoop_fs.qualified(
            f"{run_folder(spark, 'code')}/{_PACKAGE_ARCHIVE_NAME}"
        )
        hadoop_fs.write_bytes(archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes unless already configured. Both the JVM and Python hold them off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _DEFAULT_ARROW_BATCH_BYTES)


@contextmanager
def pickled_by_value(*modules: str) -> Iterator[None]:
    """Temporarily pickle these modules by value, since the Python stream planner process gets no `addPyFile` files."""
    with _ship_package_lock:
        for name in modules:
            cloudpickle.register_pickle_by_value(sys.modules[name])
        try:
            yield
        finally:
            for name in modules:
                cloudpickle.unregister_pickle_by_value(sys.modules[name])


def to_arrow_uri(path: str) -> str:
    """Convert a `FileSystem.qualified` path to an Arrow URI."""
    scheme, authority, uri_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and the path within it.

    Credentials come from the instance role or environment. Credentials in the Hadoop configuration are not used.
    """
    return fs.FileSystem.from_uri(to_arrow_uri(path))
