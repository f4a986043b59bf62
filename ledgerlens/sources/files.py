"""File system helpers built on the Hadoop FileSystem API and the session's Hadoop configuration."""

import json
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import asdict
from typing import Any, Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# The leading underscore hides this directory from Spark's readers.
BACKUP_DIR_NAME = "_replaced"


class JsonPersistenceMixin:
    """Adds JSON `save` and `load` methods to a dataclass of JSON-serializable fitted parameters."""

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**read_json(spark, path))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Only use this on directories created by the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory that the current run just created for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def replace_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Create or replace the directory at `path` with the output of `write_fn`. Nothing is deleted.

    Existing data stays at `path` until the write succeeds. It is then moved to a timestamped directory under the
    sibling `BACKUP_DIR_NAME` directory, to be cleaned up by a retention policy.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        write_fn(str(path))
        return
    backup_id = (
        f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    )
    backup_dir = f"{fs.makeQualified(hadoop_path).getParent().toString().rstrip('/')}/{BACKUP_DIR_NAME}/{backup_id}"
    backup_path = f"{backup_dir}/{hadoop_path.getName()}"
    write_fn(f"{backup_path}.new")
    _move(spark, path, backup_path)
    _move(spark, f"{backup_path}.new", path)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decode_path(metadata_field: str) -> Column:
    """Decode a percent-encoded file path or name from a scan's metadata."""
    return expr(f"url_decode(replace({metadata_field}, '+', '%2B'))")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
