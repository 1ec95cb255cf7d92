"""Scratch directories on shared storage, for intermediate results that must outlive executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.session import is_local
from tenderlens.sources.files import HadoopFileSystem

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenderlens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    parent_dir = (
        _temporary_folder.get() or f"{shared_folder(spark)}/tenderlens-{app_id}"
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place this context's scratch paths under a temporary directory that is deleted on exit."""
    temp_dir = scratch_folder(spark, "step")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        HadoopFileSystem(spark).discard(temp_dir)


def materialize(
    df: DataFrame,
    prefix: str,
    session: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage and reading it back.

    This truncates the lineage and gives the optimizer accurate size statistics for choosing
    broadcast joins. Pass ``session`` to read the result in a different session.
    """
    spark = session or df.sparkSession
    path = scratch_folder(spark, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_any(df: DataFrame, prefix: str) -> DataFrame | None:
    """Like ``materialize``, but return None if ``df`` is empty, without running a second job."""
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    df.withColumn("filled", F.lit(True)).write.parquet(path, partitionBy="filled")
    if not HadoopFileSystem(spark).exists(f"{path}/filled=true"):
        return None
    return spark.read.schema(df.schema).parquet(f"{path}/filled=true")
