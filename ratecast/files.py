"""File utilities that work on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host, for use outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_text(self, text: str) -> None:
        """Write to a temporary file and rename it into place, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.location)

    def remove(self) -> None:
        """Recursively delete a file or directory created by this run."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a directory created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def list_files(spark: SparkSession, *paths: str, name_pattern: str = "*") -> DataFrame:
    """Return one row per file under ``paths``. Files are opened only if the ``content`` column is used."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(list(paths))


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short digest that changes whenever a file under ``paths`` is added, removed or rewritten."""
    digest_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    n_files, digest = list_files(spark, *paths).agg(F.count("*"), digest_expr).first()
    return f"{n_files}:{digest}"
