"""Helpers for building a SparkSession and configuring a caller-owned one."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# On a local disk, Spark's default checkpoint file manager spawns several processes for every file rename.
_CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the session configured by spark-submit, or a local session sized for ``local_cores``."""
    builder = SparkSession.builder.appName("skyledger")
    if local_cores:
        # Disabling artifact isolation lets streaming queries share generated code instead of recompiling it.
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(SHUFFLE_PARTITIONS, local_cores)
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.codegen.cache.maxEntries", 2000)
            .config("spark.sql.artifact.isolation.enabled", False)
            .config(
                "spark.sql.streaming.checkpointFileManagerClass",
                _CHECKPOINT_FILE_MANAGER,
            )
            .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
            .config("spark.ui.enabled", False)
            .config("spark.ui.showConsoleProgress", False)
            .config("spark.python.sql.dataFrameDebugging.enabled", False)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def pickle_by_value(func: Callable) -> Callable:
    """Register the module of ``func`` for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return func
