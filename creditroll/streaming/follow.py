"""Entry points that start each streaming query on a landing directory.

With a trigger `interval` such as `1 minute`, a query runs until stopped. Without one, it processes
the available data and exits, which suits scheduled runs. Each query needs its own output directory.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditroll.plans.catalog.merge import working_copy
from creditroll.sources.tables import list_parquet_tables, read_catalog
from creditroll.streaming import live_loads, live_marts, monitors
from creditroll.streaming.runner import read_update_stream


def follow_catalog_load(
    spark: SparkSession, landing_dir: str, catalog_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start an insert-only merge of incoming deliveries into the catalogue in `catalog_dir`."""
    working_copy(
        spark, catalog_dir, catalog_dir, list_parquet_tables(spark, catalog_dir)
    )
    return live_loads.start_catalog_load(
        read_update_stream(spark, landing_dir), catalog_dir, interval
    )


def follow_csv_files(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append each incoming CSV data line exactly once to the staging or quarantine table."""
    return live_loads.start_csv_ingest(spark, landing_dir, output_dir, interval)


def follow_genre_votes(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain title and vote counts per genre as updates arrive."""
    return live_marts.start_genre_votes(
        read_update_stream(spark, landing_dir), output_dir, interval
    )


def follow_top250(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a catalogue's top 250 movies as updates arrive."""
    updates_df = read_update_stream(spark, landing_dir)
    contents_df = read_catalog(spark, catalog_dir)["contents"]
    return live_marts.start_top250(updates_df, contents_df, output_dir, interval)


def follow_hourly_stats(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain volume, invalid key and lateness metrics per event-time hour as updates arrive."""
    updates_df = read_update_stream(spark, landing_dir)
    return monitors.start_hourly_stats(updates_df, output_dir, interval)


def follow_vote_alerts(
    spark: SparkSession,
    landing_dir: str,
    catalog_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append an alert when a movie first reaches the vote threshold for the top 250."""
    updates_df = read_update_stream(spark, landing_dir)
    contents_df = read_catalog(spark, catalog_dir)["contents"]
    return monitors.start_vote_alerts(updates_df, contents_df, output_dir, interval)
