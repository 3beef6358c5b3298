"""Streaming queries that monitor the updates: hourly load metrics and vote alerts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditroll.functions import cells
from creditroll.operators.joins import filter_new_rows, prefilter_stored_rows
from creditroll.operators.keyed import first_per_key
from creditroll.plans.reports.rankings import filter_popular_movies
from creditroll.runtime.scratch import (
    materialise,
    materialise_with_metrics,
    resolve_output_dir,
)
from creditroll.schema import MOVIE, POPULAR_VOTES_THRESHOLD
from creditroll.sources.store import PendingSnapshot
from creditroll.sources.tables import read_catalog
from creditroll.streaming.replay import DEFAULT_REPLAY_BATCHES, replay_updates
from creditroll.streaming.runner import start_publishing

HOURLY_TABLE = "hourly_load_stats"
COUNTED_TABLE = "counted_updates"
ALERTS_TABLE = "vote_alerts"

_HOUR_IN_MICROS = 3_600_000_000


def start_hourly_stats(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain metrics per UTC event hour, counting each `update_id` once regardless of lateness.

    The query keeps no in-memory state. Counted IDs are published alongside the metrics in a table
    sorted by hour, and each trigger reads only the hour range covered by its micro-batch.
    """

    def apply_batch(snapshot: PendingSnapshot, batch: DataFrame) -> None:
        new_updates, hour_range = materialise_with_metrics(
            batch.distinct(), first="min(hour_no)", last="max(hour_no)"
        )
        if COUNTED_TABLE in snapshot:
            in_hour_range = F.col("hour_no").between(
                hour_range["first"], hour_range["last"]
            )
            counted_ids = snapshot.read(COUNTED_TABLE).filter(in_hour_range)
            new_updates = materialise(
                filter_new_rows(new_updates, counted_ids, ["update_id"])
            )
        key_cols = ["hour_no", "update_id"]
        snapshot.append(
            COUNTED_TABLE, new_updates.select(key_cols).sortWithinPartitions(key_cols)
        )
        metrics = new_updates.drop(*key_cols)
        if HOURLY_TABLE in snapshot:
            metrics = metrics.unionByName(snapshot.read(HOURLY_TABLE))
        totals = metrics.groupBy("hour_start").agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("updates", "bad_keys", "late_updates")
            ),
            F.max("last_received_at").alias("last_received_at"),
        )
        snapshot.replace(HOURLY_TABLE, totals)

    deltas = _compute_hourly_deltas(updates)
    return start_publishing(deltas, "hourly_stats", output_dir, apply_batch, interval)


def stream_hourly_load_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lots: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Stream the updates into a table of volume, invalid keys and late arrivals per event hour.

    An update is late if it arrived more than an hour after `changed_at`. Late updates still count
    towards their event hour. Updates with a null `changed_at` are excluded.
    """
    output_root = resolve_output_dir(spark, output_dir)
    return replay_updates(spark, data_dir, output_root, start_hourly_stats, lots).read(
        HOURLY_TABLE
    )


def start_vote_alerts(
    updates: DataFrame,
    contents: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert when a movie first exceeds the vote threshold for the top 250.

    The alerts table also serves as the deduplication state, so state and output cannot diverge.
    """
    stored_titles = contents.selectExpr(
        "tconst",
        "num_votes AS stored_votes",
        f"type = '{MOVIE}' AND num_votes > {POPULAR_VOTES_THRESHOLD} AS was_popular",
    )

    def apply_batch(snapshot: PendingSnapshot, batch: DataFrame) -> None:
        first_updates = materialise(
            first_per_key(batch, ["tconst"], "struct(batch_no, update_id)")
        )
        stored_matches = prefilter_stored_rows(first_updates, stored_titles, ["tconst"])
        if ALERTS_TABLE in snapshot:
            first_updates = filter_new_rows(
                first_updates, snapshot.read(ALERTS_TABLE), ["tconst"]
            )
        alerts = first_updates.join(stored_matches, "tconst", "left").filter(
            "was_popular IS NOT TRUE"
        )
        snapshot.append(ALERTS_TABLE, alerts.drop("was_popular"))

    vote_updates = updates.filter(cells.is_title_key()).select(
        "tconst",
        "batch_no",
        "update_id",
        F.col("title_type").alias("type"),
        cells.whole_number("num_votes", "bigint").alias("num_votes"),
    )
    above_threshold = filter_popular_movies(vote_updates).drop("type")
    return start_publishing(
        above_threshold, "vote_alerts", output_dir, apply_batch, interval
    )


def stream_vote_threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lots: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Stream the updates and return the movies that exceeded 50,000 votes for the first time.

    No alert is raised for movies already stored above the threshold, or for those that drop below
    it and cross it again. Alerts are never revised, even if an earlier delivery arrives late.
    """
    output_root = resolve_output_dir(spark, output_dir)
    start_query = partial(
        start_vote_alerts, contents=read_catalog(spark, data_dir)["contents"]
    )
    return replay_updates(spark, data_dir, output_root, start_query, lots).read(
        ALERTS_TABLE
    )


def _compute_hourly_deltas(updates: DataFrame) -> DataFrame:
    """Return each update's hourly metric deltas. Hours are epoch-aligned in every time zone."""
    changed_micros = F.unix_micros("changed_at")
    received_micros = F.unix_micros("received_at")
    hour_start = changed_micros - F.pmod(changed_micros, F.lit(_HOUR_IN_MICROS))
    return updates.filter("changed_at IS NOT NULL").select(
        "update_id",
        F.call_function("div", hour_start, F.lit(_HOUR_IN_MICROS)).alias("hour_no"),
        F.timestamp_micros(hour_start).alias("hour_start"),
        F.lit(1).alias("updates"),
        F.when(cells.is_title_key(), 0).otherwise(1).alias("bad_keys"),
        (received_micros - changed_micros > _HOUR_IN_MICROS)
        .cast("int")
        .alias("late_updates"),
        F.col("received_at").alias("last_received_at"),
    )
