"""Ranking exports and the end-to-end pipeline from feed to rankings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.keyed import create_keys_df, union_all
from creditroll.plans.catalog.loads import rebuild_from_feed
from creditroll.plans.marts.genre_votes import rank_genre_mart, write_mart
from creditroll.plans.reports import rankings
from creditroll.runtime.scratch import materialise
from creditroll.runtime.session import run_concurrently
from creditroll.sources.tables import read_feed
from creditroll.sources.targets import ParquetTarget, open_parquet_target


@dataclass(frozen=True)
class Report:
    """A ranking job and the key, name and value columns of its output."""

    job: Callable[[SparkSession, str], DataFrame]
    key: str
    name: str
    value: str


REPORTS = {
    "worst_actors": Report(rankings.top_worst_actors, "nconst", "name", "avg_rating"),
    "top_directors": Report(
        rankings.top_directors_by_movies, "nconst", "name", "number_of_movies"
    ),
    "top250": Report(
        rankings.movies_top250, "tconst", "primary_title", "average_rating"
    ),
    "genre_titles": Report(
        rankings.most_popular_genres, "genre", "genre", "number_of_contents"
    ),
    "genre_votes": Report(rank_genre_mart, "genre", "genre", "num_votes"),
}
# Reports with integer values.
_COUNTING_REPORTS = ("top_directors", "genre_titles", "genre_votes")


def build_report_entries(spark: SparkSession, **source_dirs: str) -> DataFrame:
    """Run each named report on its source directory and union the results in a common schema."""

    def run_report(name: str, source_dir: str) -> DataFrame:
        report = REPORTS[name]
        return report.job(spark, source_dir).select(
            F.lit(name).alias("report"),
            "rank",
            F.col(report.key).alias("entry"),
            F.col(report.name).alias("name"),
            F.col(report.value).cast("double").alias("value"),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(run_report, *item) for item in source_dirs.items())
        )
    )


def deduplicate_by_name(entries_df: DataFrame) -> DataFrame:
    """Deduplicate names per report, keeping the first rank and last value like an ordered map."""
    return entries_df.groupBy("report", "name").agg(
        F.min("rank").alias("first_rank"), F.max_by("value", "rank").alias("value")
    )


def ranking_name_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the three top-N rankings as JSON objects mapping name to value, in rank order.

    JSON keys must be unique, so entries with the same name are merged, keeping the first rank and
    the last value. An object can therefore have fewer entries than its ranking.
    """
    source_dirs = dict.fromkeys(["worst_actors", "top_directors", "top250"], data_dir)
    entries_df = materialise(
        deduplicate_by_name(build_report_entries(spark, **source_dirs))
    )
    _write_json_objects(
        entries_df, list(source_dirs), open_parquet_target(spark, output_dir)
    )
    return entries_df


def genre_name_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the two genre rankings as JSON objects mapping genre to value, in rank order.

    The genre datamart is first refreshed from the feed, into the same output directory.
    """
    output = open_parquet_target(spark, output_dir)
    write_mart(read_feed(spark, data_dir), output)
    source_dirs = {"genre_titles": data_dir, "genre_votes": output.path}
    entries_df = materialise(
        deduplicate_by_name(build_report_entries(spark, **source_dirs))
    )
    _write_json_objects(entries_df, list(source_dirs), output)
    return entries_df


def feed_to_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the catalogue and the genre datamart from the feed, then write all five rankings.

    Every step overwrites its own output, so the job is safe to rerun after an interruption.
    """
    feed_df = read_feed(spark, data_dir)
    output = open_parquet_target(spark, output_dir)
    rebuild_from_feed(feed_df, output.path)
    write_mart(feed_df, output)
    entries_df = build_report_entries(spark, **dict.fromkeys(REPORTS, output.path))
    return output.overwrite("rankings", entries_df.drop("name"))


def _write_json_objects(
    entries_df: DataFrame, report_names: Sequence[str], output: ParquetTarget
) -> None:
    """Overwrite each report's `name_maps/report=NAME` partition, writing `{}` for empty reports."""
    sorted_pairs_sql = (
        "sort_array(collect_list(struct(first_rank, struct(name, value) AS pair))).pair"
    )
    value_map = F.map_from_entries(F.expr(sorted_pairs_sql))
    json_expr = F.when(
        F.col("report").isin(*_COUNTING_REPORTS),
        F.to_json(value_map.cast("map<string, bigint>")),
    ).otherwise(F.to_json(value_map))
    (
        create_keys_df(entries_df.sparkSession, "report", report_names)
        .join(
            entries_df.groupBy("report").agg(json_expr.alias("json")), "report", "left"
        )
        .fillna("{}")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report")
        .text(f"{output.path}/name_maps")
    )
