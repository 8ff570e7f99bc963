"""Run streaming queries that write to keyed tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallymill.sources.keyed_table import KeyedTable

# Late data is never dropped, so there is no watermark and state grows with the key count. Keep it on disk, not on heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def upsert_stream(updates: DataFrame, folder: str, keys: Sequence[str]) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into the keyed table at ``folder``, and read that table."""
    table = KeyedTable(updates.sparkSession, folder, keys, updates.schema)
    for_each_batch(
        updates,
        folder,
        lambda df, batch_id: upsert_batch_idempotently(table, df, batch_id),
    )
    return table.read()


def upsert_batch_idempotently(table: KeyedTable, df: DataFrame, batch_id: str) -> None:
    """Upsert a micro-batch, unless it is already committed and Spark is replaying it after a failure."""
    if table.has_batch(batch_id):
        # The batch must still be evaluated so that Spark commits its state to the state store.
        df.write.format("noop").mode("append").save()
    else:
        table.upsert(df, batch_id)


def for_each_batch(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, str], None]
) -> None:
    """Call ``handler`` with each micro-batch's new or changed rows and ID until all available input is processed."""
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: handler(df, str(batch_id))
    )
    _run_query(stream.sparkSession, writer, folder)


def append_stream(stream: DataFrame, folder: str) -> None:
    """Append a stateless stream to a Parquet folder until all available input is processed."""
    _run_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", folder),
        folder,
    )


def _run_query(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    # Store the checkpoint inside the table's folder so that the two cannot be separated by accident.
    writer = writer.option("checkpointLocation", f"{folder}/_progress").trigger(
        availableNow=True
    )
    with _with_default_settings(spark, _ROCKSDB_STATE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
