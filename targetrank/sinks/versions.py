"""Versioned output directories, so that a write never overwrites earlier output.

A version is complete once it contains the ``_SUCCESS`` marker. An interrupted job leaves a directory
without the marker, which readers skip. Only one job may write to a directory at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from targetrank.errors import InvalidInput
from targetrank.filesystem import locate, glob_paths

SUCCESS_MARKER = "_SUCCESS"
_VERSION_PATTERN = re.compile(r"v(\d+)(-patch)?")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any file system that Spark can read."""
    file_system, location = locate(spark, path)
    return file_system.exists(location)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create the success marker if it is missing, since a cluster may be configured not to write it."""
    file_system, location = locate(spark, f"{path}/{SUCCESS_MARKER}")
    if not file_system.exists(location):
        file_system.create(location, False).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the success marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the output path for the next version."""
    return _path(folder, max(_list_versions(spark, folder), default=0) + 1)


def incomplete_or_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the latest version's path if it is incomplete, otherwise the next version's path."""
    last_version = max(_list_versions(spark, folder), default=0)
    return _path(
        folder,
        (
            last_version
            if last_version and not is_complete(spark, _path(folder, last_version))
            else last_version + 1
        ),
    )


def latest(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version, or ``None`` if there is none."""
    newest_first = (
        _path(folder, version)
        for version in sorted(_list_versions(spark, folder), reverse=True)
    )
    return next((path for path in newest_first if is_complete(spark, path)), None)


def _path(folder: str, version: int) -> str:
    return f"{folder}/v{version:06d}"


def _list_versions(spark: SparkSession, folder: str) -> list[int]:
    matches = list(
        filter(None, map(_VERSION_PATTERN.fullmatch, glob_paths(spark, folder, "v*")))
    )
    if any(match[2] for match in matches):
        raise InvalidInput(
            f"{folder} has patch folders, which are no longer read; write the table to a new output"
        )
    return [int(match[1]) for match in matches]
