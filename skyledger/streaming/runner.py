"""Helpers for starting checkpointed streaming queries and awaiting their termination."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger import filesystem
from skyledger.operators.figures import METRIC_PARTITIONS
from skyledger.operators.skew import get_task_count
from skyledger.session import SHUFFLE_PARTITIONS, overridden
from skyledger.workspace import cached, validate_shared_path

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_POLL_INTERVAL_SECONDS = 0.05

# A cached batch is only read two or three times before it is unpersisted, so compression is not worth the cost.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class Runner:
    """Runs named queries, each with its own checkpoint under ``checkpoint_dir``.

    With a ``trigger_interval`` they run until stopped; without one they process all available data and stop.
    """

    checkpoint_dir: str
    trigger_interval: str | None = None

    def for_each_batch(
        self,
        name: str,
        df: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        mode: str = "append",
        cache: bool = False,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call ``write_batch(batch_df, label)`` for every batch; set ``cache`` if it reads the batch more than once.

        The label is an idempotency key that stays the same when a batch is replayed. It includes the
        checkpoint's query ID, because batch IDs restart under a new checkpoint.

        An aggregation commits its state when its batch is evaluated, which must happen exactly once.
        It therefore also needs ``cache`` if ``write_batch`` may skip an already processed batch.
        """
        validate_shared_path(df.sparkSession, self.checkpoint_dir)
        query_id: Future[str] = Future()

        def write_labelled_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"{query_id.result()}-{batch_id:010d}"
            with cached(batch_df) if cache else nullcontext():
                write_batch(batch_df, label)

        trigger = (
            {"processingTime": self.trigger_interval}
            if self.trigger_interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .foreachBatch(write_labelled_batch)
            .trigger(**trigger)
        )
        # Spark cannot resize a stateful query's shuffle: the checkpoint fixes the partition count permanently.
        spark = df.sparkSession
        num_partitions = spark.conf.get(SHUFFLE_PARTITIONS, str(get_task_count(spark)))
        with overridden(
            spark,
            {
                SHUFFLE_PARTITIONS: num_partitions,
                **_UNCOMPRESSED_CACHE_CONF,
                **(settings or {}),
            },
        ):
            query = writer.option(
                "checkpointLocation", f"{self.checkpoint_dir}/{name}"
            ).start()
        query_id.set_result(query.id)
        return query

    def label_prefix(self, spark: SparkSession, name: str) -> str | None:
        """Return the batch label prefix for query ``name``, or None if it has never run under this checkpoint."""
        metadata_path = f"{self.checkpoint_dir}/{name}/metadata"
        return (
            json.loads(filesystem.read_bytes(spark, metadata_path))["id"]
            if filesystem.is_file(spark, metadata_path)
            else None
        )


def get_small_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for state with one row per window and dimension, regardless of message volume."""
    return {SHUFFLE_PARTITIONS: str(min(get_task_count(spark), METRIC_PARTITIONS))}


def get_large_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config to keep unbounded state off-heap in RocksDB, unless a state store is already set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return {}
    return {
        _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            time.sleep(_POLL_INTERVAL_SECONDS)
            for query in [query for query in running if not query.isActive]:
                query.awaitTermination()
                running.remove(query)
    finally:
        for query in running:
            query.stop()


class LiveTable:
    """A result table and the streaming queries that update it."""

    def __init__(self, read: Callable[[], DataFrame], *queries: StreamingQuery) -> None:
        self.read, self.queries = read, queries

    def final(self) -> DataFrame:
        """Wait for the queries to terminate and return the result."""
        await_queries(*self.queries)
        return self.read()
