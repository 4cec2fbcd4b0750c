"""Start streaming queries that checkpoint to their store directory."""

import json
from collections.abc import Mapping
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillsift.runtime import paths
from tillsift.runtime.session import preferring
from tillsift.sources.batches import AppendOnlyTable

# Arguments for ``DataStreamWriter.trigger``. Use ``{"processingTime": "1 minute"}``, for example,
# for a long-running query.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

# Without a watermark state is never evicted, so keep it on disk rather than on the executor heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition preallocates megabytes of disk, however little state it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def require_matching_settings(
    spark: SparkSession, store: str, **settings: int | str
) -> None:
    """Save the settings that a store's data depends on, and raise if they differ on resume."""
    path = f"{store}/settings.json"
    requested = json.dumps(settings, sort_keys=True)
    if not paths.exists(spark, path):
        paths.write_file(spark, path, requested.encode())
    elif (saved := paths.read_file(spark, path).decode()) != requested:
        raise ValueError(
            f"The store {store} was started with {saved}, not with {requested}."
        )


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, store: str, trigger: Trigger
) -> StreamingQuery:
    """Start or resume a streaming query, which keeps the session config in effect at startup."""
    with preferring(spark, STATE_STORE_CONF):
        return (
            writer.option("checkpointLocation", f"{store}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def start_update_stream(
    aggregated_df: DataFrame, table: AppendOnlyTable, store: str, trigger: Trigger
) -> StreamingQuery:
    """Start or resume a streaming aggregation, writing each batch's updated rows to ``table``."""
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        table.write_stateful
    )
    return start_stream(aggregated_df.sparkSession, writer, store, trigger)
