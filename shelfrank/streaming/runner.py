"""Streaming source readers and exactly-once micro-batch commits to a `TableStore`."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.operators.frames import union_all
from shelfrank.sources import files, shop
from shelfrank.sources.scratch import scratch_scope, stage
from shelfrank.sources.store import TableChange, TableStore

Trigger = Mapping[str, Any]
# Builds the table changes for a micro-batch, given the batch and the store's state before it.
BatchChangesFn = Callable[[DataFrame, TableStore], Mapping[str, TableChange]]

# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class ShopStreamSource:
    """Reader for the shop's source tables as Parquet file streams with declared schemas."""

    source: shop.ShopSource
    max_files_per_batch: int = 1000

    def events(self) -> DataFrame:
        """Return the stream of raw clickstream events."""
        return self._stream(shop.EVENTS_TABLE, shop.EVENTS_SCHEMA)

    def properties(self) -> DataFrame:
        """Return the union of both property change streams."""
        streams = [
            self._stream(name, shop.PROPERTIES_SCHEMA) for name in shop.PROPERTY_TABLES
        ]
        return union_all(streams)

    def requests(self) -> DataFrame:
        """Return the stream of recommendation requests."""
        return self._stream(shop.REQUESTS_TABLE, shop.REQUESTS_SCHEMA)

    def _stream(self, name: str, schema: str) -> DataFrame:
        # Spark can stream a single file only through a glob, so build one matching just this path.
        path_glob = re.sub(r"\w\Z", r"[\g<0>]", self.source.existing_path(name))
        reader = self.source.spark.readStream.option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )
        return reader.schema(schema).parquet(path_glob)


def start_commit_stream(
    stream_df: DataFrame,
    location: str,
    build_changes: BatchChangesFn,
    trigger: Trigger = AVAILABLE_NOW,
    within: Callable[[DataFrame], AbstractContextManager] = nullcontext,
) -> StreamingQuery:
    """Start or resume a query that commits each micro-batch's table changes to `location`.

    Each commit records its batch ID, so a batch that Spark replays after a failure is skipped if
    it was already committed. `build_changes` and the commit run inside the context manager that
    `within` returns for the batch.
    """
    spark = stream_df.sparkSession
    store = TableStore(spark, location)
    checkpoint_path = f"{store.location}/checkpoint"
    if store.is_complete and not files.exists(spark, checkpoint_path):
        raise ValueError(
            f"{location} has tables but no checkpoint, so no stream can resume there"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Stage the batch so that it and its state update run once, however often it is read.
            staged = stage(batch_df)
            if batch_id > store.notes.get("batch_id", -1):
                # Read with the caller's session, since a stateful stream's session disables AQE.
                staged_df = spark.read.schema(batch_df.schema).parquet(
                    staged.folder.path
                )
                with within(staged_df):
                    store.commit(
                        {"batch_id": batch_id}, **build_changes(staged_df, store)
                    )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
    )
    return _start_with_rocksdb_state(spark, writer)


def _start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start the query with the RocksDB state store unless a provider is already configured.

    There is no watermark, so state grows without bound. The query copies the setting at startup,
    so it can be unset afterwards.
    """
    with _query_start_lock:
        if spark.conf.get(_STATE_PROVIDER_KEY, None):
            return writer.start()
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_PROVIDER_KEY)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
