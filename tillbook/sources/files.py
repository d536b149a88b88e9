"""File utilities built on the Hadoop FileSystem API, to support any storage Spark can read."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with a scheme, so every reader resolves it the same."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_status(spark: SparkSession, folder: str, pattern: str) -> Sequence[Any]:
    """Return the ``FileStatus`` of each glob ``pattern`` match in ``folder``, sorted by name."""
    fs, hadoop_path = get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or ()


def read_in_file_order(scan: DataFrame) -> DataFrame:
    """Read a Parquet table's files in the order of the tasks that wrote them.

    A single scan would assign files to tasks by size instead.
    """
    paths = sorted(scan.inputFiles(), key=lambda path: (len(path), path))
    reader = scan.sparkSession.read.schema(scan.schema)
    file_dfs = [reader.parquet(escape_glob(unquote(path))) for path in paths]
    return reduce(DataFrame.union, file_dfs) if file_dfs else scan


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``file`` URIs in a scan's file index, including empty files that Spark skips."""
    files = pa.table({"file": pa.array(scan.inputFiles(), pa.string())})
    return scan.sparkSession.createDataFrame(files)
