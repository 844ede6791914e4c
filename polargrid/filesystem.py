"""File I/O on any file system that Spark can write to, using Hadoop on the driver and Arrow in tasks."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

TEMP_FILE_SUFFIX = ".draft"

_URI_PATTERN = re.compile(r"([\w+.-]+):(?://([^/]*))?(/.*)?", re.DOTALL)
# Object stores have no directories, and their writes are atomic.
_OBJECT_STORES = ("s3", "gcs")
_BUFFER_BYTES = 1 << 18
_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    return hadoop_fs.exists(path)


def directory_contains(spark: SparkSession, location: str, name: str) -> bool:
    """Return whether the location is a directory containing ``name``. Some file systems reject paths under a file."""
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    return hadoop_fs.isDirectory(path) and exists(spark, f"{location}/{name}")


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    if not hadoop_fs.mkdirs(path):
        raise OSError(f"{location} can't be made")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location (scheme and absolute path), which resolves the same way on every node."""
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    return hadoop_fs.makeQualified(path).toString()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, without recursing."""
    hadoop_fs, path = _resolve_hadoop_path(spark, directory)
    return [status.getPath().getName() for status in hadoop_fs.listStatus(path)]


def get_directory_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    hadoop_fs, path = _resolve_hadoop_path(spark, directory)
    return hadoop_fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    stream = hadoop_fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a text file, raising ``FileExistsError`` if it already exists."""
    hadoop_fs, target_path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{location}.{uuid.uuid4().hex}{TEMP_FILE_SUFFIX}"
    )
    stream = hadoop_fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if hadoop_fs.exists(target_path) or not hadoop_fs.rename(temp_path, target_path):
        raise FileExistsError(f"{location} was written by someone else")


class TemporaryDirectory:
    """A temporary directory under ``parent``, deleted by ``remove`` or when the Spark application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/intermediate-{uuid.uuid4().hex}"
        self._system, self._path = _resolve_hadoop_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def get_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified location, for use in tasks. File systems are cached."""
    scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    arrow_fs, base_path = _filesystem_cache[root_uri]
    return arrow_fs, base_path.rstrip("/") + path


def read_file_in_task(location: str) -> bytes:
    """Read the entire file at a qualified location."""
    arrow_fs, path = get_arrow_filesystem(location)
    with arrow_fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def write_file_in_task(location: str, content: bytes) -> None:
    """Atomically write a file at a qualified location, so failed or duplicate task attempts leave no partial file."""
    arrow_fs, path = get_arrow_filesystem(location)
    is_object_store = arrow_fs.type_name in _OBJECT_STORES
    with (
        arrow_fs.open_output_stream(path, compression=None)
        if is_object_store
        else stream_in_task(location)
    ) as stream:
        stream.write(content)


@contextmanager
def stream_in_task(location: str) -> Iterator[NativeFile]:
    """Yield a stream to a hidden temporary file, which is moved to the qualified location only on success."""
    arrow_fs, path = get_arrow_filesystem(location)
    parent_dir = path.rsplit("/", 1)[0]
    if arrow_fs.type_name not in _OBJECT_STORES:
        arrow_fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}{TEMP_FILE_SUFFIX}"
    try:
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        arrow_fs.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            arrow_fs.delete_file(temp_path)
        raise
