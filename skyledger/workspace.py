"""Staging directories on cluster-shared storage, and helpers to materialize intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.filesystem import OwnedDirectory, qualify_path
from skyledger.session import is_local


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a single-process session may go without."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def validate_shared_path(spark: SparkSession, path: str) -> None:
    """Reject node-local paths on a cluster. An explicit ``file://`` path is assumed to be a shared mount."""
    if is_local(spark) or path.startswith(
        ("file:", spark.conf.get("spark.checkpoint.dir", None) or "file:")
    ):
        return
    if qualify_path(spark, path).startswith("file:"):
        raise ValueError(
            f"{path} is local to one machine; name a folder that every executor can reach"
        )


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root directory."""
    return f"{get_shared_root(spark)}/skyledger/{purpose}-{uuid4().hex}"


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a shared staging directory and read them back.

    The result has truncated lineage, survives executor loss, and gives the optimizer accurate size
    statistics. The files are deleted when the application exits.
    """
    staging_dir = OwnedDirectory(
        rows.sparkSession, make_unique_path(rows.sparkSession, purpose)
    )
    staging_dir.remove_at_exit()
    return _materialize_to_parquet(rows, staging_dir.path)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the files on context exit so long-running streams don't accumulate them."""
    staging_dir = OwnedDirectory(
        rows.sparkSession, make_unique_path(rows.sparkSession, purpose)
    )
    try:
        yield _materialize_to_parquet(rows, staging_dir.path)
    finally:
        staging_dir.remove()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def force_evaluation(rows: DataFrame) -> None:
    """Execute the plan of ``rows`` for its side effects, such as populating a cache or committing streaming state."""
    rows.select().write.format("noop").mode("append").save()


@contextmanager
def cached(rows: DataFrame, eagerly: bool = True) -> Iterator[DataFrame]:
    """Persist ``rows``, eagerly or on first use, and unpersist on context exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        if eagerly:
            force_evaluation(rows)
        yield rows
    finally:
        rows.unpersist()
