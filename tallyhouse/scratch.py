"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse import files
from tallyhouse.session import is_local

_application_dirs: dict[tuple[str, str], str] = {}
_scoped_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return `spark.checkpoint.dir`, falling back to the SparkContext's checkpoint directory.

    Only a local session may leave both unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir_uri = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(files.create_app_temp_folder(spark, temp_dir_uri, "tallyhouse"))
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_dirs:
        _application_dirs[key] = files.create_app_temp_folder(
            spark, checkpoint_dir, "tallyhouse"
        )
    return _application_dirs[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` or application ends."""
    return f"{_scoped_dir.get() or _get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _use_scratch_dir(scratch_dir: str) -> Iterator[None]:
    token = _scoped_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_dir.reset(token)


def _temporary_scope_dir(spark: SparkSession) -> AbstractContextManager[str]:
    return files.temporary_folder(spark, _get_application_dir(spark), "scope")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Long-running streams need this cleanup."""
    with _temporary_scope_dir(spark) as scope_dir, _use_scratch_dir(scope_dir):
        yield


def apply_materialized_steps(
    initial_df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps that each materialize their result, retaining only the last two results."""
    spark = initial_df.sparkSession
    df = initial_df
    steps = list(steps)
    with ExitStack() as previous_scope:
        for step in steps[:-1]:
            with ExitStack() as current_scope:
                with _use_scratch_dir(
                    current_scope.enter_context(_temporary_scope_dir(spark))
                ):
                    df = step(df)
                previous_scope.close()
                previous_scope.push(current_scope.pop_all())
        return steps[-1](df) if steps else df


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to shared Parquet files and read them back.

    This truncates the lineage and gives the optimizer accurate size statistics. To keep the result
    after a `scratch_scope` exits, pass a path obtained from `new_scratch_path` before entering it.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete its intermediate scratch data."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return materialize(build_df(), path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    return materialized_df, observation.get
