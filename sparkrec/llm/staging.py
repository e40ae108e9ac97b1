"""Written steps of a multi-stage job.

A step is written once as Parquet into the folder that the cluster shares for
checkpoints, then read back.  That cuts its lineage, survives lost executors
and gives the planner real sizes for the joins that follow.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sparkrec.storage import checkpoint_dir


_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new place in shared storage, which :func:`temporary_steps` deletes where it is in force."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    if _written.get() is not None:
        _written.get().append(path)
    return path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that :func:`new_folder` named."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Deletes all steps that are written within the block at its end.  Results that read them must be written by then."""
    token = _written.set([])
    try:
        yield
    finally:
        for path in _written.get():
            delete_folder(spark, path)
        _written.reset(token)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to shared storage and read back with the same columns."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
