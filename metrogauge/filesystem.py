"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def join(directory: str, name: str) -> str:
    """Join ``name`` onto ``directory``, which may be a URI."""
    return f"{str(directory).rstrip('/')}/{name}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ()) > 0


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def promote_single_part_file(spark: SparkSession, directory: str, target: str) -> None:
    """Move a newly written directory's only part file to ``target`` and delete the directory."""
    (part_file,) = glob(spark, join(directory, "part-*"))
    fs, source = _resolve_hadoop_path(spark, part_file)
    if not fs.rename(source, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {part_file} to {target}")
    fs.delete(source.getParent(), False)


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Register a temporary directory created by this run for deletion on application exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    fs.deleteOnExit(hadoop_path)


def delete_temp_dir(spark: SparkSession, directory: str) -> None:
    """Delete a directory immediately, but only if it was registered with :func:`delete_on_exit`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)
