"""Shared source and exactly-once sink for the streaming queries.

Every stream has a `start_*` function that takes a streaming DataFrame. `follow` runs it on a
landing directory, and `replay` backfills it from the archived deliveries in a data directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditroll.runtime.scratch import scratch_scope
from creditroll.schema import UPDATES_SCHEMA
from creditroll.sources.store import PendingSnapshot, TableStore

# Each micro-batch adds a part to the tables it appends to. Parts are compacted above this limit.
MAX_PARTS = 200


def read_update_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a stream of updates from the Parquet files under `landing_dir`.

    Each delivery is expected to land atomically through a directory move. Files per trigger are
    not limited, because a limit could split a delivery across micro-batches.
    """
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    return reader.parquet(str(landing_dir), recursiveFileLookup=True)


def start_publishing(
    stream: DataFrame,
    stream_name: str,
    output_dir: str,
    apply_batch: Callable[[PendingSnapshot, DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to the tables in `output_dir` exactly once.

    The batch ID is committed together with its output, so a batch that Spark retries after a crash
    is detected. Without an `interval`, the query processes all available data and stops.
    """
    store = TableStore(stream.sparkSession, output_dir)

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress.get(stream_name, -1):
            # Spark only commits the query's state if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.publish(**{stream_name: batch_id}) as snapshot, scratch_scope():
            apply_batch(snapshot, batch)
        store.compact(MAX_PARTS)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output_dir}/_checkpoints/{stream_name}")
        .trigger(**trigger)
        .start()
    )
