"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import uuid
from contextlib import closing
from itertools import islice

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this file into a folder once all of the folder's data is committed.
SUCCESS_MARKER = "_SUCCESS"


def find(
    spark: SparkSession, folder: str, pattern: str, limit: int | None = None
) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    fs, path = get_fs_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    matches = (
        status.getPath().toString()
        for status in islice(fs.globStatus(path) or (), limit)
    )
    return sorted("/".join(match.split("/")[-depth:]) for match in matches)


def find_last(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the URI of the last glob match by name, without fetching the others from the JVM."""
    fs, path = get_fs_and_path(spark, f"{folder}/{pattern}")
    matches = fs.globStatus(path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, path = get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"Cannot move {source} to {target}")


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder unless it exists, and return its fully qualified URI."""
    fs, path = get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    return qualify_uri(spark, folder)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, as Spark's readers report it."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def publish(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_location = f"{location.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    fs, path = get_fs_and_path(spark, temp_location)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())
    move(spark, temp_location, location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    fs, path = get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def mark_success(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker to record that a folder is completely written."""
    fs, path = get_fs_and_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(path)


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
