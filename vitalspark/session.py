"""Session settings and shared storage locations.

Jobs that write intermediate or output tables put them under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings a job over many patients benefits from; none of them changes a
# result.  Adaptive execution coalesces small shuffle partitions and splits
# skewed join partitions at run time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a machine-local folder would be lost
    with its executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return d.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for one run's tables."""
    return f"{checkpoint_dir(spark)}/vitalspark/{name}-{uuid.uuid4().hex[:12]}"


# Stage tables that the running job has written, if it removes them itself.
_stages: ContextVar[list[str] | None] = ContextVar("stages", default=None)


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that the running job has written."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def own_stages(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that :func:`materialize` writes in this block.

    Whatever is needed afterwards has to be saved elsewhere before it ends.
    """
    paths: list[str] = []
    token = _stages.set(paths)
    try:
        yield
    finally:
        _stages.reset(token)
        for p in paths:
            remove(spark, p)


def writes_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a job that returns a table it has written: its stages go at the end."""

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **options) -> DataFrame:
        with own_stages(spark):
            return job(spark, *args, **options)

    return run


def saves_result(job: Callable) -> Callable:
    """Saves what a job returns, one table or several, so that the stages it reads can go."""

    @functools.wraps(job)
    def run(spark: SparkSession, *args, **options):
        outer = _stages.get()
        with own_stages(spark):
            result = job(spark, *args, **options)
            token = _stages.set(outer)
            try:
                if isinstance(result, tuple):
                    return tuple(materialize(r, "result") for r in result)
                return materialize(result, "result")
            finally:
                _stages.reset(token)

    return run


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (and the plan) at a stage boundary: a lost executor
    recomputes at most the stage since the last written table, and later
    operators that read the result twice do not repeat the work before it.
    The table is written once, columnar and compressed, which costs less
    than an RDD checkpoint (row serialization, and a second computation when
    nothing is cached).
    """
    path = new_location(df.sparkSession, f"tmp-{name}")
    stages = _stages.get()
    if stages is not None:
        stages.append(path)
    df.write.mode("errorifexists").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
