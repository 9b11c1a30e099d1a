"""File operations using the Hadoop API, so paths resolve the same way as in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    return _resolve_path(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, path = _resolve_path(spark, folder)
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename atomically, overwriting a file at `target`. Fail if it is a non-empty folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    source_path = _resolve_path(spark, source)[1]
    target_path = _resolve_path(spark, target)[1]
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop_conf = spark._jsc.hadoopConfiguration()
    context = hadoop.FileContext.getFileContext(target_path.toUri(), hadoop_conf)
    context.rename(source_path, target_path, options)


def set_part_extension(spark: SparkSession, folder: str, extension: str) -> None:
    """Replace the extension of each Spark part file in `folder` with `extension`."""
    file_system, path = _resolve_path(spark, folder)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for name in list_names(spark, folder):
        if name.startswith("part-"):
            target_path = path_class(path, name.partition(".")[0] + extension)
            if not file_system.rename(path_class(path, name), target_path):
                raise OSError(f"cannot rename {name} in {folder}")


def create_app_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under `parent` that is deleted when the application exits."""
    file_system, path = _resolve_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it when the context exits."""
    file_system, path = _resolve_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    file_system.mkdirs(path)
    try:
        yield path.toString()
    finally:
        file_system.delete(path, True)


@contextmanager
def atomic_output_file(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path for a single part file, then move that file to `target` on success."""
    file_system, path = _resolve_path(spark, target)
    with temporary_folder(
        spark, path.getParent().toString(), "_staging"
    ) as staging_dir:
        output_dir = f"{staging_dir}/output"
        yield output_dir
        (part_file,) = (
            name for name in list_names(spark, output_dir) if name.startswith("part-")
        )
        # The local file system writes a checksum file that would go stale if the output is edited.
        file_system.delete(
            _resolve_path(spark, f"{output_dir}/.{part_file}.crc")[1], False
        )
        move(spark, f"{output_dir}/{part_file}", target)
