"""File helpers built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Return a glob pattern that matches exactly ``path``."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in ``folder`` that match a glob; empty if the folder doesn't exist."""
    file_system, path = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or folder exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they don't exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as file:
        file.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return text written by ``write_text_file``; empty if the file is missing or being replaced."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    try:
        with closing(file_system.open(path)) as file:
            return bytes(file.readAllBytes()).decode()
    except Py4JJavaError:
        return ""
