"""Streaming tables derived from the latest state of each title.

Spark's state store holds one row per title, and each trigger updates only the titles in its
micro-batch. No watermark or deduplication is needed because the latest update does not depend on
arrival order. Updates for hot titles are reduced map-side before the shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from creditroll import feed
from creditroll.functions import cells
from creditroll.operators.joins import filter_new_rows
from creditroll.operators.keyed import last_per_key
from creditroll.plans.reports.rankings import get_top_rated, filter_popular_movies
from creditroll.runtime.scratch import materialise, resolve_output_dir
from creditroll.sources.store import PendingSnapshot
from creditroll.sources.tables import read_catalog
from creditroll.streaming.replay import DEFAULT_REPLAY_BATCHES, replay_updates
from creditroll.streaming.runner import start_publishing

GENRE_TABLE = "dm_live_genre_votes"
CANDIDATES_TABLE = "top250_contenders"
TOP250_TABLE = "movies_top250"


def get_latest_per_title(
    updates: DataFrame, required_cols: Sequence[str], optional_cols: Sequence[str] = ()
) -> DataFrame:
    return last_per_key(
        feed.parse_title_updates(updates, required_cols, optional_cols),
        ["tconst"],
        feed.RECENCY_ORDER_SQL,
    )


def compute_vote_deltas(updates: DataFrame) -> DataFrame:
    """Return a stream of `titles` and `num_votes` deltas for the genres listed in `genres`.

    A newer update retracts the title's previous values and adds the new ones.
    """
    state_cols = ["changed_at", "update_id", "genres", "num_votes"]

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.sort_values(state_cols[:2]).drop_duplicates("tconst", keep="last")

    def update_title_state(
        _key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        incoming_rows = (
            row for pdf in batches for row in zip(*(pdf[name] for name in state_cols))
        )
        latest = max(incoming_rows, key=lambda row: row[:2])
        previous = state.getOption
        if previous is None or latest[:2] > previous[:2]:
            state.update(latest)
            signed_rows = [(latest, 1), (previous, -1)] if previous else [(latest, 1)]
            deltas = [
                (genres, sign, sign * votes)
                for (_, _, genres, votes), sign in signed_rows
            ]
            yield pd.DataFrame(deltas, columns=["genres", "titles", "num_votes"])

    vote_updates = feed.parse_title_updates(updates, ["num_votes"], ["genres"])
    vote_updates = vote_updates.withColumn("changed_at", F.unix_micros("changed_at"))
    return (
        vote_updates.mapInPandas(deduplicate_batches, vote_updates.schema)
        .groupBy("tconst")
        .applyInPandasWithState(
            update_title_state,
            "genres string, titles bigint, num_votes bigint",
            vote_updates.select(state_cols).schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


def start_genre_votes(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain title and vote counts per genre using `compute_vote_deltas`."""

    def apply_batch(snapshot: PendingSnapshot, deltas: DataFrame) -> None:
        genre = F.explode(F.array_distinct(cells.tokens("genres"))).alias("genre")
        metrics = deltas.select(genre, "titles", "num_votes")
        if GENRE_TABLE in snapshot:
            metrics = metrics.unionByName(snapshot.read(GENRE_TABLE))
        agg_exprs = (F.sum(metric).alias(metric) for metric in ("titles", "num_votes"))
        snapshot.replace(
            GENRE_TABLE, metrics.groupBy("genre").agg(*agg_exprs).where("titles > 0")
        )

    deltas = compute_vote_deltas(updates)
    return start_publishing(
        deltas, "genre_votes", output_dir, apply_batch, interval, "update"
    )


def stream_genre_votes_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lots: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Stream the updates into a datamart of title counts and current votes per genre.

    Unlike the batch datamart, this uses each title's latest update, so a title's votes are
    reassigned when its genres change.
    """
    output_root = resolve_output_dir(spark, output_dir)
    return replay_updates(spark, data_dir, output_root, start_genre_votes, lots).read(
        GENRE_TABLE
    )


def start_top250(
    updates: DataFrame,
    contents: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the top 250 movies, initialised from the stored `contents`.

    Each trigger processes only the changed titles and the candidates table. That table holds all
    movies above the vote threshold and supplies a replacement when a title leaves the top 250.
    """
    columns = ["tconst", "primary_title", "average_rating", "num_votes"]

    def apply_batch(snapshot: PendingSnapshot, batch: DataFrame) -> None:
        changed = materialise(batch)
        if CANDIDATES_TABLE in snapshot:
            previous_candidates = snapshot.read(CANDIDATES_TABLE)
        else:
            previous_candidates = filter_popular_movies(contents).select(*columns)
        unchanged = filter_new_rows(previous_candidates, changed, ["tconst"])
        candidates = unchanged.unionByName(
            filter_popular_movies(changed).select(*columns)
        )
        snapshot.replace(
            TOP250_TABLE, get_top_rated(snapshot.replace(CANDIDATES_TABLE, candidates))
        )

    titles = get_latest_per_title(
        updates, ["title_type", "primary_title", "avg_rating", "num_votes"]
    )
    titles = titles.withColumnsRenamed(
        {"title_type": "type", "avg_rating": "average_rating"}
    )
    return start_publishing(
        titles, "top250", output_dir, apply_batch, interval, "update"
    )


def stream_movies_top250(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lots: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Apply the update stream to the stored contents and return the last published top 250.

    A title's latest complete update replaces its type, name, rating and votes. A movie that leaves
    the top 250 is replaced by the next-ranked candidate.
    """
    output_root = resolve_output_dir(spark, output_dir)
    start_query = partial(
        start_top250, contents=read_catalog(spark, data_dir)["contents"]
    )
    return replay_updates(spark, data_dir, output_root, start_query, lots).read(
        TOP250_TABLE
    )
