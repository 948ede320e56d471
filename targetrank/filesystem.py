"""File system access outside Spark's readers, using Hadoop on the driver and PyArrow on executors."""

from __future__ import annotations

import os
from contextlib import closing
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their PyArrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, using the session's default scheme and host if missing."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths under ``base_dir`` that match the glob ``pattern``, relative to ``base_dir``."""
    file_system, hadoop_path = locate(spark, f"{base_dir}/{pattern}")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch all paths as one string to avoid a JVM round trip per path.
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return [
        "/".join(path.split("/")[-1 - pattern.count("/") :])
        for path in listing.split("\n")
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as file:
        file.write(text.encode())


def list_files(spark: SparkSession, base_dir: str, pattern: str) -> DataFrame:
    """List the qualified ``path``, ``length`` and ``modificationTime`` of matching files without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(base_dir).drop("content")


def resolve_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified or local path to a PyArrow ``FileSystem`` and the path within it."""
    scheme, rest = (
        path.split(":", 1) if urlsplit(path).scheme else ("file", os.path.abspath(path))
    )
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
