"""Save and load fitted models of bounded size as NumPy archives on any Spark-accessible file system, without pickle."""

from collections.abc import Sequence
from io import BytesIO
from uuid import uuid4
from zipfile import BadZipFile

import numpy as np
from numpy.lib.npyio import NpzFile
from pyspark.sql import SparkSession

from fleetmeter.errors import JobError
from fleetmeter.filesystem import FileSystem
from fleetmeter.sources.tables import source_must_exist


def save_arrays(spark: SparkSession, path: str, **arrays: np.ndarray | int) -> None:
    """Write the arrays to a temporary file, then rename it to `path`. Fail if `path` already exists."""
    fs = FileSystem(spark)
    buffer = BytesIO()
    temp_path = f"{path}.{uuid4().hex}.draft"
    if fs.exists(path):
        raise JobError(f"{path} exists already and is not replaced")
    np.savez(buffer, **arrays)
    fs.write_bytes(temp_path, buffer.getvalue())
    fs.move(temp_path, path)


def load_arrays(
    spark: SparkSession, path: str, names: Sequence[str]
) -> list[np.ndarray]:
    with source_must_exist(path, "model"):
        file = spark.read.load(path, "binaryFile").first()
    try:
        with NpzFile(BytesIO(file.content if file else b"")) as archive:
            return [archive[name] for name in names]
    except (BadZipFile, KeyError, ValueError) as error:
        raise JobError(f"{path} is not a saved model of this kind: {error}") from error
