"""A resumable feed load in numbered chunks. Earlier chunks take precedence on duplicate keys."""

import math

from pyspark.sql import DataFrame, SparkSession

from creditroll.operators.chunks import Chunks
from creditroll.plans.catalog.merge import merge_feed
from creditroll.plans.catalog.normalise import RowOrder
from creditroll.runtime.scratch import resolve_output_dir, scratch_scope
from creditroll.runtime.session import create_isolated_session
from creditroll.runtime.sizing import divide_broadcast_threshold
from creditroll.sources.store import TableStore
from creditroll.sources.tables import read_feed

CHUNK_ORDER = RowOrder("line_no", delivery="chunk_no")


def chunked_catalog_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    chunk_rows: int = 100_000,
    max_steps: int = 20,
) -> DataFrame:
    """Load the feed in chunks and return each person with the chunk that inserted them.

    Earlier chunks take precedence. Each step commits consecutive whole chunks and checkpoints the
    last chunk number, so an interrupted load resumes from there. Each step compares its keys with
    all previously loaded data, so chunks are split evenly across at most `max_steps` steps to keep
    the cost linear. More steps lose less work on interruption; the result is the same.

    The broadcast threshold is divided among the steps. Otherwise each could qualify as a small
    batch, and all the keys of a large feed would be broadcast, one step at a time.
    """
    session = create_isolated_session(spark)
    store = TableStore(session, resolve_output_dir(spark, output_dir))
    with scratch_scope():
        chunks = Chunks(read_feed(session, data_dir), "line_no", chunk_rows)
        chunk_spec = f"{chunks.total_rows} rows in chunks of {chunk_rows} rows"
        if (saved_spec := store.progress.get("cut", chunk_spec)) != chunk_spec:
            raise ValueError(
                f"This load was begun with {saved_spec} and cannot go on with {chunk_spec}"
            )

        chunks_per_step = max(math.ceil(chunks.count / max_steps), 1)
        divide_broadcast_threshold(session, math.ceil(chunks.count / chunks_per_step))
        for first_chunk in range(
            store.progress.get("chunks_complete", 0) + 1,
            chunks.count + 1,
            chunks_per_step,
        ):
            last_chunk = min(first_chunk + chunks_per_step - 1, chunks.count)
            with store.publish(
                from_empty=first_chunk == 1, chunks_complete=last_chunk, cut=chunk_spec
            ) as transaction:
                merge_feed(
                    transaction, chunks.select(first_chunk, last_chunk), CHUNK_ORDER
                )
    persons = TableStore(spark, store.root).read("persons")
    return persons.select("nconst", "chunk_no", "name", "birth_year", "death_year")
