"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from clickmill.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialize_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    If neither is set, a local session falls back to a temporary directory and any other session raises.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="clickmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_scratch_root(spark)}/clickmill/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it along with the values of the given aggregates.

    An ``Observation`` would avoid the extra scan, but it makes the session non-serializable, which
    breaks any MLlib models the caller fits afterwards.
    """
    materialized = materialize(df)
    return (
        materialized,
        materialized.agg(*(agg.alias(name) for name, agg in aggregates.items()))
        .collect()[0]
        .asDict(),
    )


def materialize_sorted(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize ``df`` partitioned and sorted by ``keys``, so sort-merge joins on them don't reshuffle it."""
    # A checkpoint preserves its partitioning and sort order only when adaptive query execution is disabled.
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df.repartition(*keys).sortWithinPartitions(*keys))


def materialize_table(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, enabling column pruning as well as partition pruning on ``split_by``.

    Also useful for iterative self-joins: a checkpoint retains its plan's size estimate, which would
    be raised to a power on every iteration.
    """
    temp_dir = _materialize_folder.get()
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_path(df.sparkSession, "step")
    )
    df.write.parquet(path, partitionBy=split_by)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    return materialized.select(*df.columns) if split_by else materialized


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up intermediate files created in this context. Use ``materialize`` for results that must outlive it.

    Shuffle files are deleted as each query finishes rather than at a later garbage collection. Tables from
    ``materialize_table`` are written to a dedicated temporary directory, which is deleted on exit.
    """
    temp_dir = new_scratch_path(spark, "steps")
    token = _materialize_folder.set(temp_dir)
    try:
        with session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield
    finally:
        _materialize_folder.reset(token)
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
