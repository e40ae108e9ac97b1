"""Where jobs put the tables they publish, and how lineage is cut.

Jobs write their outputs below one shared root folder: the session setting
``sparkrec.output.dir``, else a folder in ``spark.checkpoint.dir``.  On a
cluster one of them must be set, so any executor can read what another wrote;
a session whose tasks all run on one machine may use its warehouse folder.

Every write goes to a new ``run=<id>`` folder and is then recorded in a
``_commits`` table.  Readers take the newest committed run.  A rerun therefore
replaces the earlier output for readers without deleting anything, and a job
that dies half way leaves no committed partial output.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "sparkrec.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    return value or None


def _shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; where all tasks run on this machine, a folder in the warehouse will do."""
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering it with the context if needed."""
    context = spark.sparkContext._jsc.sc()
    if not context.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(_shared_folder(spark))
    return context.getCheckpointDir().get()


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut.

    It is kept as Parquet: a fraction of the size of Spark's own checkpoints,
    which hold whole rows, and the planner knows its real size in later joins.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder for published tables."""
    configured = _conf(spark, OUTPUT_DIR_KEY)
    return configured.rstrip("/") if configured else _shared_folder(spark) + "/sparkrec-output"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def publish(df: DataFrame, name: str, *, run_id: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new run of table ``name`` and return it read back.

    Reading the written files back cuts the lineage, so later steps do not
    recompute the plan.
    """
    spark = df.sparkSession
    run_id = run_id or new_run_id()
    base = table_path(spark, name)
    path = f"{base}/run={run_id}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    (spark.createDataFrame([(run_id, path)], "run_id string, path string")
     .coalesce(1).write.mode("append").parquet(f"{base}/_commits"))
    return spark.read.parquet(path)


def current_path(spark: SparkSession, name: str) -> str | None:
    """Path of the newest committed run of ``name``, or None."""
    base = table_path(spark, name)
    try:
        commits = spark.read.parquet(f"{base}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no commit yet
    row = commits.agg(F.max_by("path", "run_id").alias("path")).first()
    return row["path"] if row else None


def read_current(spark: SparkSession, name: str) -> DataFrame:
    path = current_path(spark, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} has no committed run")
    return spark.read.parquet(path)
