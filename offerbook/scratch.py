"""Intermediate data, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from offerbook.session import is_local
from offerbook.sources.folders import Folder

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, cleaned up when the application or scope ends."""
    parent_dir = _scoped_folder.get() or _get_application_folder(spark)
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss without being recomputed, and its size
    is known to the planner, which broadcasts it only when it is below the session's threshold.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def observe_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an ``Observation`` that collects metrics on write without an extra job."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.observe(observation, *metric_columns), observation


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory inside the ``with`` block and delete it on exit.

    DataFrames materialized inside the block cannot be read afterwards.
    """
    with Folder(spark, _get_application_folder(spark)).draft() as folder:
        token = _scoped_folder.set(folder.path)
        try:
            yield
        finally:
            _scoped_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    key = (spark.conf.get("spark.app.id"), root)
    if key not in _application_folders:
        _application_folders[key] = Folder(spark, root).new_temporary("offerbook").path
    return _application_folders[key]


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerbook-"))
    return sc.getCheckpointDir()
