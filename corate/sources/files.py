"""Utilities for any file system that Spark supports: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from corate.cluster import confined_to, new_checkpoint_path


class InputError(ValueError):
    """Raised when an input is missing or invalid."""


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matches_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or a glob whose first match is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = fs.globStatus(hadoop_path)
    return bool(matches) and matches[0].isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isFile():
            yield name
        else:
            yield from (
                f"{name}/{subpath}" for subpath in list_files(spark, f"{folder}/{name}")
            )


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def publish_text(spark: SparkSession, text: str, draft: str, path: str) -> None:
    """Write ``text`` atomically by staging it at ``draft`` and renaming it to ``path``."""
    write_text(spark, text, draft)
    publish(spark, draft, path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to ``path``, which must not already exist."""
    fs, staging_path = _resolve_hadoop_path(spark, draft)
    _, final_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(final_path.getParent())
    if fs.exists(final_path) or not fs.rename(staging_path, final_path):
        raise OSError(f"Could not create {path}.")


def url_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path as encoded in Spark's file URLs, without the scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage for all checkpoints in the block, and delete it on exit."""
    path = new_checkpoint_path(spark, label)
    fs, hadoop_path = _prepare_output_path(spark, path)
    try:
        with confined_to(spark, path):
            yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden staging directory in ``parent`` and yield its name. It is deleted only if the block succeeds."""
    name = f"_draft-{uuid.uuid4().hex[:12]}"
    fs, hadoop_path = _prepare_output_path(spark, f"{parent}/{name}")
    yield name
    fs.delete(hadoop_path, True)


def _prepare_output_path(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")
    return fs, hadoop_path
