"""File listing and small control file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from functools import cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's path relative to the listed folder (``below``), full path and Spark-reported URI."""

    below: str
    path: str
    uri: str


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files_recursively(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List files recursively in path order, including empty and hidden files that Spark skips."""
    fs, root = resolve_hadoop_path(spark, folder)
    prefix = fs.makeQualified(root).toString().rstrip("/")
    entries = []
    pending_dirs = [root]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                entry = _found(status)
                entries.append(
                    entry._replace(below=entry.path[len(prefix) + 1 :] or entry.below)
                )
    return sorted(entries)


def describe_file(spark: SparkSession, file: str) -> FileEntry:
    """Return the ``FileEntry`` for a single file, relative to its parent folder."""
    fs, path = resolve_hadoop_path(spark, file)
    return _found(fs.getFileStatus(path))


def make_file_describer(spark: SparkSession) -> Callable[[str], FileEntry]:
    """Return a ``describe_file`` variant that uses one cached lookup per parent folder.

    Bare file names and names that may need special escaping fall back to a per-file lookup.
    """
    describe_folder = cache(lambda folder: describe_file(spark, folder))

    def describe(file: str) -> FileEntry:
        folder, separator, name = file.rpartition("/")
        if not separator or not re.fullmatch(r"\w[\w .=-]*", name, re.ASCII):
            return describe_file(spark, file)
        _, path, uri = (
            part.rstrip("/") for part in describe_folder(folder + separator)
        )
        return FileEntry(name, f"{path}/{name}", f"{uri}/{name.replace(' ', '%20')}")

    return describe


def _found(status) -> FileEntry:
    path = status.getPath()
    full_path = path.toString()
    uri = path.toUri().toString().replace(":///", ":/", 1)
    return FileEntry(full_path.rpartition("/")[2], full_path, uri)


def folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def find_last_file_number(
    spark: SparkSession, folder: str, name_of: Callable[[int], str]
) -> int:
    """Return the highest file number in ``folder``, or 0 if there are no numbered files.

    Files must be numbered consecutively from 1. Binary search needs only a few existence checks,
    whereas the cost of listing grows with the number of files.
    """
    fs, parent = resolve_hadoop_path(spark, folder)

    def is_missing(number: int) -> bool:
        return not fs.exists(parent.suffix(f"/{name_of(number)}"))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 4
    return bisect_left(range(1, upper_bound), True, key=is_missing)


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_atomically(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a file containing ``text``, raising ``FileExistsError`` if it exists."""
    temp_name = f"_{uuid4().hex}"
    fs, path = resolve_hadoop_path(spark, f"{folder}/{temp_name}")
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_draft(spark, folder, temp_name, name)


def commit_draft(spark: SparkSession, folder: str, draft: str, name: str) -> None:
    """Rename a hidden staged entry in ``folder`` to ``name``, raising if the target exists."""
    fs, target = resolve_hadoop_path(spark, f"{folder}/{name}")
    if fs.exists(target) or not fs.rename(
        resolve_hadoop_path(spark, f"{folder}/{draft}")[1], target
    ):
        raise FileExistsError(f"{folder}/{name}")
