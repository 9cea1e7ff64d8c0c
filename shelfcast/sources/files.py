"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from shelfcast.runtime import new_work_dir

# Spark creates this file in the output directory as the last step of a successful write.
SUCCESS_MARKER = "_SUCCESS"
_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.spark-staging-*,.*.crc}"


def join(base_path: str, *segments: str) -> str:
    """Join path segments onto a base path, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether a write to the directory was committed."""
    return is_file(spark, join(directory, SUCCESS_MARKER))


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Mark the directory as committed."""
    fs, marker_path = _get_fs_and_path(spark, join(directory, SUCCESS_MARKER))
    fs.create(marker_path, True).close()


def list_committed_subdirs(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the immediate subdirectories that have a success marker."""
    fs, marker_glob = _get_fs_and_path(spark, join(directory, "*", SUCCESS_MARKER))
    return [
        status.getPath().toString().split("/")[-2]
        for status in fs.globStatus(marker_glob) or ()
    ]


def is_safe_to_overwrite(spark: SparkSession, path: str) -> bool:
    """Return whether the path does not exist or contains only Spark output, committed or not."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return True
    _, output_glob = _get_fs_and_path(spark, join(path, _SPARK_OUTPUT_GLOB))
    return len(fs.listStatus(hadoop_path)) == len(fs.globStatus(output_glob) or ())


def contains_path(spark: SparkSession, directory: str, path: str) -> bool:
    """Return whether ``path`` equals ``directory`` or is nested under it."""
    return _qualify_path(spark, path).startswith(_qualify_path(spark, directory))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory on shared storage and delete it when the ``with`` block exits."""
    scratch_dir = new_work_dir(spark, label)
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return join(fs.makeQualified(hadoop_path).toString(), "")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
