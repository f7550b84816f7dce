"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

# By default, a file stream skips late-arriving files that are more than a week older than the newest file.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": f"{(date.max - date.min).days}d"}


class FileEntry(NamedTuple):
    """A file's relative path, modification time in epoch milliseconds, and size in bytes."""

    path: str
    modified: int
    size: int


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def walk(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Recursively yield every file under a folder, including those that Spark's readers skip."""
    fs, path = _get_fs_and_path(spark, folder)
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory():
            yield from (
                FileEntry(f"{name}/{subpath}", *rest)
                for subpath, *rest in walk(spark, f"{folder}/{name}")
            )
        else:
            yield FileEntry(name, status.getModificationTime(), status.getLen())


def entries(spark: SparkSession, folder: str, names: Iterable[str]) -> list[FileEntry]:
    """Return a `FileEntry` for each named file under a folder, skipping files that do not exist."""
    resolved_paths = {
        name: _get_fs_and_path(spark, f"{folder}/{name}") for name in names
    }
    statuses = {
        name: fs.getFileStatus(path)
        for name, (fs, path) in resolved_paths.items()
        if fs.exists(path)
    }
    return [
        FileEntry(name, status.getModificationTime(), status.getLen())
        for name, status in statuses.items()
    ]


def get_fingerprint(spark: SparkSession, location: str) -> tuple[int, int, int]:
    """Return the size in bytes, file count and modification time of a file or folder, or zeros if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return 0, 0, 0
    summary = fs.getContentSummary(path)
    return (
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(path).getModificationTime(),
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raises `FileExistsError` if it already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = _get_fs_and_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename completed output into place. Raises `FileExistsError` instead of overwriting the target."""
    fs, target_path = _get_fs_and_path(spark, target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(target)
