"""Lightweight metadata operations on any Hadoop-compatible file system (HDFS, object stores, local)."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

from fleetmeter.errors import JobError


class FileSystem:
    """Wrapper around the Hadoop FileSystem API, using the session's configuration. It never deletes files."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def matches(self, pattern: str) -> bool:
        """Return whether any file or directory matches a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def names(self, directory: str) -> list[str]:
        """List the names of a directory's direct children, or return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def file_count(self, path: str) -> int:
        """Recursively count the files at or under a path."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getFileCount()

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path(target)):
            raise JobError(
                f"cannot move {source} to {target}; is another job writing there?"
            )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(content)

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        self.write_text(temp_path, text)
        self.move(temp_path, path)
