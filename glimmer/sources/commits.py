"""Folders that readers see whole or not at all.

A writer fills a new folder below a base folder and then puts one empty mark
into it.  Creating a file is a single step on every file system, so a writer
that stops earlier leaves a folder that no reader looks at, and what was
committed before stays as it is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARK = "_COMMITTED"


def _path(spark: SparkSession, path: str):
    """A Hadoop path and the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def committed(spark: SparkSession, base: str) -> list[str]:
    """The committed folders below ``base``, oldest first."""
    pattern, fs = _path(spark, f"{base}/*/{MARK}")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(pattern) or ())


def latest(spark: SparkSession, base: str) -> str | None:
    """The folder committed last, if there is one."""
    return next(reversed(committed(spark, base)), None)


def new_folder(spark: SparkSession, base: str) -> str:
    """A name for the next folder; it comes after all committed ones."""
    last = latest(spark, base)
    number = int(last.rsplit("/", 1)[1].split("-")[0]) + 1 if last else 1
    return f"{base}/{number:09d}-{uuid.uuid4().hex[:8]}"


def commit(spark: SparkSession, folder: str) -> None:
    """Make a folder visible to readers."""
    mark, fs = _path(spark, f"{folder}/{MARK}")
    fs.create(mark, False).close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when files are added to, removed from or replaced in a table."""
    table, fs = _path(spark, path)
    content = fs.getContentSummary(table)
    return f"{path}:{content.getLength()}:{content.getFileCount()}:{fs.getFileStatus(table).getModificationTime()}"
