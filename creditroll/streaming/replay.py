"""Backfill a stream from the archived deliveries in a data directory.

Deliveries are landed in batches, and the stream resumes from its checkpoint for each one. More
batches give smaller micro-batches but the same final state. The landing directory also records
what has been ingested, so a later replay lands only the missing updates and files.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditroll.operators.joins import lookup_join
from creditroll.runtime import files
from creditroll.runtime.scratch import materialise, scratch_scope
from creditroll.sources import csv_feed
from creditroll.sources.archive import land_atomically, write_csv_files
from creditroll.sources.store import TableStore
from creditroll.sources.tables import read_line_archive, read_updates
from creditroll.streaming.runner import read_update_stream

DEFAULT_REPLAY_BATCHES = 2


def replay_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start_query: Callable[..., StreamingQuery],
    num_batches: int,
) -> TableStore:
    """Run `start_query(updates, output_dir=...)` on updates not landed by a previous replay.

    This includes late-arriving deliveries and rows added to deliveries that have already landed.
    """
    landing_dir = f"{output_dir}/landing"
    with scratch_scope():
        pending = read_updates(spark, data_dir)
        if files.list_names(spark, landing_dir):
            reader = spark.read.schema("update_id bigint")
            landed_ids = reader.parquet(
                landing_dir, recursiveFileLookup=True
            ).distinct()
            pending = materialise(
                lookup_join(pending, landed_ids, "update_id", "left_anti")
            )
        else:
            # The stream needs an input file to publish its tables, even if there are no updates.
            land_atomically(spark, landing_dir, pending.limit(0).write.parquet)
        writers = [
            batch.write.parquet
            for batch in _split_into_batch_ranges(pending, num_batches)
        ]
        for _ in _land_batches_sequentially(spark, landing_dir, writers):
            start_query(
                read_update_stream(spark, landing_dir), output_dir=output_dir
            ).awaitTermination()
    return TableStore(spark, output_dir)


def replay_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    start_query: Callable[[SparkSession, str, str], StreamingQuery],
    num_batches: int,
) -> TableStore:
    """Run `start_query(spark, csv_dir, output_dir)` on archived CSV files that have not landed."""
    landing_dir = f"{output_dir}/csv_landing"
    with scratch_scope():
        lines = read_line_archive(spark, data_dir)
        if files.list_names(spark, landing_dir):
            landed_files = materialise(csv_feed.list_file_names(spark, landing_dir))
            lines = lookup_join(lines, landed_files, "file_name", "left_anti")
            num_batches = 0 if lines.isEmpty() else num_batches
        batch_index = F.pmod(F.xxhash64("file_name"), F.lit(num_batches))
        writers = [
            partial(write_csv_files, lines.filter(batch_index == i))
            for i in range(num_batches)
        ]
        for _ in _land_batches_sequentially(spark, landing_dir, writers):
            start_query(spark, landing_dir, output_dir).awaitTermination()
    return TableStore(spark, output_dir)


def _land_batches_sequentially(
    spark: SparkSession, landing_dir: str, writers: list[Callable[[str], None]]
) -> Iterator[None]:
    """Yield after landing each batch. If there are none, yield once to allow crash recovery."""
    for write in writers:
        land_atomically(spark, landing_dir, write)
        yield
    if not writers:
        yield


def _split_into_batch_ranges(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    min_batch_no, max_batch_no = updates.agg(
        F.min("batch_no"), F.max("batch_no")
    ).first()
    if min_batch_no is None:
        return []
    range_size = math.ceil((max_batch_no - min_batch_no + 1) / num_batches)
    range_starts = range(min_batch_no, max_batch_no + 1, range_size)
    return [
        updates.filter(F.col("batch_no").between(start, start + range_size - 1))
        for start in range_starts
    ]
