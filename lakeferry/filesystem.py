"""Lightweight metadata operations on any file system accessible to the Spark session."""

import uuid
from contextlib import closing
from typing import Self
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._files = self._path.getFileSystem(self._settings)

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Self:
        """Create a path from a percent-encoded URI, as returned by `DataFrame.inputFiles`."""
        return cls(spark, unquote(uri))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def contains(self, relative_path: str) -> bool:
        return self._files.exists(self._new_path(self._path, relative_path))

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def parquet_rows(self) -> int:
        """Return the row count from the Parquet file footer."""
        input_file_class = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader_class.open(input_file_class.fromPath(self._path, self._settings))
        ) as reader:
            return reader.getRecordCount()

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def revision(self) -> str:
        """Return a version string built from the modification time and size, to detect a replaced file."""
        status = self._files.getFileStatus(self._path)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def usage(self) -> tuple[int, int]:
        """Return the directory's recursive file count and total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves consistently on every node."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def remove(self) -> None:
        """Delete the path recursively."""
        self._files.delete(self._path, True)

    def require_writable(self) -> None:
        """Check write access by creating and deleting a probe file. Raise `OSError` on failure."""
        probe = self._new_path(self._path, f"_probe-{uuid.uuid4().hex}")
        try:
            self._files.create(probe, False).close()
            self._files.delete(probe, False)
        except Py4JJavaError as error:
            raise OSError(
                f"Cannot write to {self._path}: {error.java_exception.getMessage()}"
            ) from error
