"""Path and small-file utilities for any file system that Spark can read."""

from __future__ import annotations

import re
from contextlib import closing
from secrets import token_hex

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as required by the catalog."""
    hadoop_path, file_system = _get_hadoop_path_and_fs(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    hadoop_path, file_system = _get_hadoop_path_and_fs(spark, path)
    return file_system.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[list[str]]:
    """Return the paths matching a glob, each as a list of components relative to ``base_dir``."""
    glob_path, file_system = _get_hadoop_path_and_fs(
        spark, f"{escape_glob(base_dir)}/{pattern}"
    )
    paths = (
        status.getPath().toString().split("/")
        for status in file_system.globStatus(glob_path)
    )
    return [parts[-pattern.count("/") - 1 :] for parts in paths]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    hadoop_path, file_system = _get_hadoop_path_and_fs(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, path: str, contents: str) -> None:
    """Create a small file atomically by renaming a temporary file. Fail if it already exists."""
    hadoop_path, file_system = _get_hadoop_path_and_fs(spark, path)
    temp_path = hadoop_path.suffix(f".{token_hex(4)}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(contents.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another writer has created {path}")


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a directory under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/temporary_{token_hex(16)}"
    hadoop_path, file_system = _get_hadoop_path_and_fs(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _get_hadoop_path_and_fs(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
