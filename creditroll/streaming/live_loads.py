"""Streaming ingestion of update deliveries into the catalogue and CSV files into staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditroll import feed
from creditroll.operators.joins import lookup_join
from creditroll.plans.catalog.merge import merge_feed, working_copy
from creditroll.plans.catalog.normalise import RowOrder
from creditroll.runtime.scratch import materialise, resolve_output_dir
from creditroll.runtime.session import run_concurrently
from creditroll.schema import FEED_COLUMNS, TABLES
from creditroll.sources import csv_feed
from creditroll.sources.store import PendingSnapshot
from creditroll.sources.tables import Catalog
from creditroll.streaming.replay import (
    DEFAULT_REPLAY_BATCHES,
    replay_csv_files,
    replay_updates,
)
from creditroll.streaming.runner import start_publishing

BATCH_ORDER = RowOrder("update_id", delivery="batch_no", has_copies=True)

STAGED_TABLE = "staged_records"
QUARANTINE_TABLE = "quarantined_lines"


def start_catalog_load(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start an insert-only merge of incoming deliveries into the catalogue in `output_dir`.

    A micro-batch may contain any number of complete deliveries; earlier ones still take precedence.
    """

    def process_batch(snapshot: PendingSnapshot, batch_df: DataFrame) -> None:
        # Materialise first: micro-batches lack column pruning, and the merge runs several scans
        # that each need only a few columns.
        merge_feed(snapshot, materialise(batch_df), BATCH_ORDER)

    return start_publishing(
        updates, "catalog_load", output_dir, process_batch, interval
    )


def stream_catalog_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lots: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Stream the updates into a copy of the catalogue and return the inserted credits.

    The result matches loading the deliveries sequentially: the highest `update_id` takes precedence
    within a delivery, and existing rows are never updated. Rows that arrive after a later delivery
    has been loaded therefore insert only the keys that are still missing.
    """
    root = working_copy(spark, data_dir, output_dir).root
    store = replay_updates(spark, data_dir, root, start_catalog_load, lots)

    catalog = Catalog.of(store)
    schema = f"{TABLES['person_content'].schema}, batch_no int"
    inserted_df = (
        store.read("person_content", schema)
        .filter("batch_no IS NOT NULL")
        .drop("characters")
    )
    enriched_df = inserted_df
    for column, name in TABLES["person_content"].links.items():
        keys_df = catalog[name].selectExpr(
            f"{TABLES[name].id_column} AS {column}", *TABLES[name].key
        )
        enriched_df = lookup_join(enriched_df, keys_df, column, skew_of=inserted_df)
    return enriched_df.selectExpr(
        "tconst",
        "nconst",
        "batch_no",
        "name AS profession",
        "person_job",
        "is_known_for",
    )


def start_csv_ingest(
    spark: SparkSession, csv_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming CSV data line exactly once to the staging or quarantine table."""

    def process_batch(snapshot: PendingSnapshot, batch_df: DataFrame) -> None:
        reject_reason = F.when(F.col("kind") == "malformed", "malformed_line")
        reject_reason = reject_reason.otherwise(feed.title_key_error())
        validated_df = (
            csv_feed.with_feed_columns(batch_df)
            .withColumn("reason", reject_reason)
            .withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
        )
        lines_df = csv_feed.number_lines(validated_df).filter(
            "kind IN ('record', 'malformed')"
        )
        valid_df = lines_df.filter("reason IS NULL").select("file_name", *FEED_COLUMNS)
        invalid_df = lines_df.filter("reason IS NOT NULL").select(
            "file_name", "reason", "line"
        )
        run_concurrently(
            snapshot.spark,
            lambda: snapshot.append(STAGED_TABLE, feed.normalize_nulls(valid_df)),
            lambda: snapshot.append(QUARANTINE_TABLE, invalid_df),
        )

    text_df = csv_feed.read_text(spark.readStream, csv_dir)
    return start_publishing(text_df, "csv_ingest", output_dir, process_batch, interval)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lots: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Stream archived CSV files into staging; count staged rows, rejects and titles per file.

    Records with a valid title key are staged. Other records and malformed lines are quarantined
    with a reason, and blank lines are dropped.
    """
    root = resolve_output_dir(spark, output_dir)
    store = replay_csv_files(spark, data_dir, root, start_csv_ingest, lots)
    staged_df = store.read(STAGED_TABLE, "file_name string, tconst string")
    quarantined_df = store.read(QUARANTINE_TABLE, "file_name string, reason string")
    return (
        staged_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("tconst").alias("staged_rows"),
            F.count("reason").alias("quarantined_rows"),
            F.count_distinct("tconst").alias("titles"),
        )
    )
