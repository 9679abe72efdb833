"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stationflow.errors import SetupError
from stationflow.sources.filesystem import TemporaryFolder
from stationflow.sources.parquet import parquet_writer, read_parquet

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SetupError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


@cache
def _get_session_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_dir(spark))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing :func:`scratch_scope` (or else the application) exits."""
    return f"{(_current_scope.get() or _get_session_folder(spark)).location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a long-running stream."""
    folder = TemporaryFolder(spark, _get_session_folder(spark).location)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage and giving the planner its actual size."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    parquet_writer(frame).save(path)
    return read_parquet(spark, frame.schema, [path])


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Lineage is kept, so partitions are recomputed after executor loss."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
