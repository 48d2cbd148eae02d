"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted paths directly under ``directory``, excluding those Spark's readers treat as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        f"{directory}/{name}" for name in names if not name.startswith(("_", "."))
    )


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path :func:`glob_paths` would return, or None, without fetching the others from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it. ``path`` must not already exist.

    A concurrent writer is reliably rejected only on file systems where rename is atomic and doesn't overwrite, such
    as HDFS.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
