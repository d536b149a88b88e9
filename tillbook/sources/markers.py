"""Versioned commit markers that identify a folder's current output.

Jobs write data to new paths and then commit one small marker. Readers follow the latest marker, so
a job's output becomes visible atomically, and nothing is overwritten or deleted.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from tillbook.sources.files import get_fs_and_path, glob_status

CommitMarker = dict[str, Any]


class PublishConflict(RuntimeError):
    """Another writer has published since this one read the folder."""


def read_latest_marker(spark: SparkSession, folder: str) -> tuple[int, CommitMarker]:
    """Return the latest version number and its marker, or ``(0, {})`` before the first commit."""
    statuses = glob_status(spark, folder, "_versions/[0-9]*.json")
    if not statuses:
        return 0, {}
    latest_path = statuses[len(statuses) - 1].getPath()
    stream = get_fs_and_path(spark, folder)[0].open(latest_path)
    try:
        return int(latest_path.getName().removesuffix(".json")), json.loads(
            stream.readAllBytes()
        )
    finally:
        stream.close()


def commit_marker(
    spark: SparkSession,
    folder: str,
    version: int,
    marker: CommitMarker,
    after: int | None = None,
) -> None:
    """Commit ``marker`` as ``version`` with a single rename.

    Raises:
        PublishConflict: if the latest version is no longer ``after`` (default: ``version - 1``).
            A concurrent commit can go undetected, so use one writer per folder at a time.
    """
    file_system, temp_path = get_fs_and_path(
        spark, f"{folder}/_versions/draft-{uuid.uuid4().hex}"
    )
    _, final_path = get_fs_and_path(spark, f"{folder}/_versions/{version:012d}.json")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(marker).encode())
    finally:
        stream.close()
    is_expected_version = read_latest_marker(spark, folder)[0] == (
        version - 1 if after is None else after
    )
    if not (is_expected_version and file_system.rename(temp_path, final_path)):
        raise PublishConflict(f"another job has published to {folder} in the meantime")
