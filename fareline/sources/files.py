"""File utilities that work on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class in one Py4J call; chained attribute access costs one per package."""
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match for a glob pattern, exists."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Fetch all paths as one string to avoid a JVM round trip per path.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        _get_java_class(spark, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
    )
    return sorted(joined_paths.split("\0"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def parquet_layout(spark: SparkSession, path: str) -> str:
    """Read the schema from a Parquet file's footer without running a Spark job."""
    converter = _get_java_class(
        spark, "org.apache.parquet.format.converter.ParquetMetadataConverter"
    )
    footer = _get_java_class(
        spark, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(
        spark._jsc.hadoopConfiguration(),
        _get_fs_and_path(spark, path)[1],
        converter.SKIP_ROW_GROUPS,
    )
    return footer.getFileMetaData().getSchema().toString()


def write_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Write a marker file, optionally containing a short string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return a marker file's content, or an empty string if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.getFileStatus(hadoop_path).getLen():
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted on application exit."""
    path = f"{parent.rstrip('/')}/fareline-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it when the context exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
