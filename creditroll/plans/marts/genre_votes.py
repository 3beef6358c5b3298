"""The votes-per-genre datamart, computed directly from the feed.

Unlike the catalogue, the datamart does not filter out invalid rows. A title is counted once per
genre, using the votes from the first row with that genre. Rows with no title key are grouped as a
single title.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions import cells
from creditroll.operators.joins import filter_new_rows
from creditroll.operators.ordering import rank_rows
from creditroll.plans.catalog import normalise
from creditroll.plans.ingest.csv_files import MALFORMED_TABLE
from creditroll.runtime.scratch import scratch_scope, materialise_for_size_stats
from creditroll.runtime.session import run_concurrently
from creditroll.sources import csv_feed
from creditroll.sources.archive import restore_csv_files
from creditroll.sources.store import TableStore
from creditroll.sources.tables import read_feed, read_updates
from creditroll.sources.targets import Target, open_parquet_target, open_target

MART_TABLE = "dm_most_popular_genres"
# State tables for incremental refreshes of the datamart.
DETAIL_TABLE = "genre_title_votes"
TOTALS_TABLE = "genre_vote_totals"


def get_first_seen_votes(feed_df: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Return the minimum `order_by` as `first_seen`, and its `num_votes`, per `genre` and `tconst`.

    Rows are deduplicated by title and genre list before the lists are exploded. Both steps are hash
    aggregations with partial aggregation, so skew in titles or genres adds no cost.
    """
    first_seen_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.min_by("num_votes", "first_seen").alias("num_votes"),
    ]
    return (
        feed_df.select(
            cells.text("tconst").alias("tconst"),
            "genres",
            F.expr(order_by).alias("first_seen"),
            cells.whole_number("num_votes", "bigint").alias("num_votes"),
        )
        .filter(cells.all_present("genres"))
        .groupBy("tconst", "genres")
        .agg(*first_seen_aggs)
        .withColumn("genre", F.explode(cells.tokens("genres")))
        .groupBy("genre", "tconst")
        .agg(*first_seen_aggs)
    )


def sum_votes_per_genre(detail_df: DataFrame) -> DataFrame:
    """Sum votes per genre. The total is null if none of the genre's titles has votes."""
    return detail_df.groupBy("genre").agg(F.sum("num_votes").alias("num_votes"))


def write_mart(feed_df: DataFrame, target: Target) -> DataFrame:
    """Overwrite the datamart from raw feed rows and return the written table."""
    return target.overwrite(
        MART_TABLE, sum_votes_per_genre(get_first_seen_votes(feed_df))
    )


def rank_by_votes(mart_df: DataFrame) -> DataFrame:
    order_by = [F.desc_nulls_first("num_votes"), "genre"]
    return rank_rows(mart_df, order_by).select("genre", "num_votes", "rank")


def rank_genre_mart(spark: SparkSession, target: str) -> DataFrame:
    """Rank the genres of an existing datamart by votes, without refreshing it."""
    return rank_by_votes(open_target(spark, target).read(MART_TABLE))


def genre_title_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the datamart's detail rows, with one vote count per genre and title.

    The count comes from the first row with that title and genre, even if it is null there. Use this
    to trace an unexpected total back to `first_line_no`.
    """
    return get_first_seen_votes(read_feed(spark, data_dir)).withColumnRenamed(
        "first_seen", "first_line_no"
    )


def most_popular_genres_by_votes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the genre datamart from the full feed and rank its genres by votes.

    `target` is a directory, `table:DATABASE` or `jdbc`.
    """
    return rank_by_votes(
        write_mart(read_feed(spark, data_dir), open_target(spark, target))
    )


def build_mart_from_csv(
    spark: SparkSession, csv_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the genre datamart from a directory of CSV files, quarantining malformed lines.

    Columns are mapped by position. `target` is a directory, `table:DATABASE` or `jdbc`.
    """
    output = open_target(spark, target)
    with scratch_scope():
        raw_text = csv_feed.read_text(spark.read, csv_dir)
        parsed = csv_feed.parse_by_position(raw_text, ["tconst", "genres", "num_votes"])
        mart_df, _ = run_concurrently(
            spark,
            lambda: write_mart(parsed.records, output),
            lambda: output.overwrite(MALFORMED_TABLE, parsed.malformed),
        )
    return mart_df


def csv_to_genre_mart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the genre datamart from the archived CSV files.

    The scan projects only three of the 27 columns, so this is much cheaper than a full load.
    """
    return build_mart_from_csv(spark, restore_csv_files(spark, data_dir), target)


def update_mart_incrementally(
    store: TableStore, source_df: DataFrame, order_by: str, *, from_feed: bool
) -> None:
    """Append new (genre, title) pairs to the detail table and add them to the totals.

    The stored totals use `from_feed` to distinguish feed rows from updates.
    """
    pairs_df = (
        get_first_seen_votes(source_df, order_by)
        .drop("first_seen")
        .withColumn("from_feed", F.lit(from_feed))
    )
    with store.publish() as draft:
        if DETAIL_TABLE in draft:
            pairs_df = filter_new_rows(
                pairs_df, draft.read(DETAIL_TABLE), ["genre", "coalesce(tconst, '')"]
            )
        metrics_df = draft.append(DETAIL_TABLE, pairs_df).selectExpr(
            "genre",
            "if(from_feed, num_votes, NULL) AS votes_before",
            "num_votes AS votes_after",
            "if(from_feed, 0L, 1L) AS new_titles",
        )
        if TOTALS_TABLE in draft:
            metrics_df = metrics_df.unionByName(draft.read(TOTALS_TABLE))
        sum_aggs = (F.sum(metric).alias(metric) for metric in metrics_df.columns[1:])
        draft.replace(TOTALS_TABLE, metrics_df.groupBy("genre").agg(*sum_aggs))


def refresh_genre_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply updates to the datamart incrementally and return each genre's votes before and after.

    The feed is read only if the output directory has no saved state. "Before" always refers to the
    feed alone, so the refresh is idempotent.
    """
    output = open_parquet_target(spark, output_dir)
    store = TableStore(spark, output.path)
    if DETAIL_TABLE not in store:
        update_mart_incrementally(
            store, read_feed(spark, data_dir), "line_no", from_feed=True
        )
    updates_df = read_updates(spark, data_dir)
    update_mart_incrementally(
        store, updates_df, "struct(batch_no, update_id)", from_feed=False
    )
    totals_df = store.read(TOTALS_TABLE)
    output.overwrite(
        MART_TABLE, totals_df.selectExpr("genre", "votes_after AS num_votes")
    )
    return totals_df


def reconcile_genre_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare datamart and catalogue title counts and votes per genre for the same feed.

    They differ because the catalogue drops invalid rows and uses each title's latest vote count.
    """
    mart_df = (
        get_first_seen_votes(read_feed(spark, data_dir))
        .groupBy("genre")
        .agg(F.count("*").alias("mart_titles"), F.sum("num_votes").alias("mart_votes"))
    )
    valid_df = normalise.read_valid_feed(spark, data_dir)
    deduplicated_df = materialise_for_size_stats(
        normalise.deduplicate_per_batch(valid_df, ["tconst", "genres", "num_votes"])
    )
    latest_votes = F.max_by(cells.whole_number("num_votes", "bigint"), "line_no").alias(
        "num_votes"
    )
    model_df = (
        normalise.extract_content_genres(deduplicated_df)
        .join(deduplicated_df.groupBy("tconst").agg(latest_votes), "tconst")
        .groupBy("genre")
        .agg(
            F.count("*").alias("model_titles"), F.sum("num_votes").alias("model_votes")
        )
    )
    return (
        mart_df.join(model_df, "genre", "left")
        .fillna(0, ["model_titles", "model_votes"])
        .withColumn("vote_gap", F.expr("coalesce(mart_votes, 0) - model_votes"))
    )
