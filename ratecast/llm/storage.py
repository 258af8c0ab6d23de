"""Direct file I/O from tasks, for formats that have no Spark data source.

Tasks use Arrow file systems to access a directory mounted on every executor, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from ratecast.files import SharedPath


def create_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Create an output directory and return its URI. Raise rather than overwrite if it is not empty."""
    path = SharedPath(spark, output_dir)
    if path.names():
        raise FileExistsError(f"{output_dir} is not empty")
    path.create_folder()
    return path.uri()


@contextmanager
def create_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success.

    A failed task leaves no visible partial file, and a task that runs twice produces a single file.
    """
    fs, dir_path = FileSystem.from_uri(folder_uri)
    temp_path = f"{dir_path}/.{name}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, f"{dir_path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on a mounted file system."""
    fs, path = FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )


def read_array(file: pa.NativeFile, dtype: str, start: int, stop: int) -> np.ndarray:
    """Read elements ``[start, stop)`` of a flat array file. Reads from memory-mapped files are zero-copy."""
    item_size = np.dtype(dtype).itemsize
    file.seek(int(start) * item_size)
    return np.frombuffer(
        file.read_buffer(int(stop - start) * item_size), dtype, int(stop - start)
    )
