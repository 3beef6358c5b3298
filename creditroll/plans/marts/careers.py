"""The person datamart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.keyed import deterministic_max_by
from creditroll.plans.catalog import views
from creditroll.schema import MOVIE
from creditroll.sources.tables import Catalog, read_catalog
from creditroll.sources.targets import open_target

_COUNT_COLUMNS = ("credits", "movies", "known_for", "total_votes")


def aggregate_careers(catalog: Catalog) -> DataFrame:
    """Aggregate credits per person, pre-aggregating by role to also find the main role."""
    contents = catalog["contents"].select(
        "content_id", "tconst", "type", "average_rating", "num_votes"
    )
    credits = views.get_credits_by_role(catalog, columns=["is_known_for"])
    per_role = (
        views.join_contents(catalog, credits, contents)
        .groupBy("person_id", "role")
        .agg(
            F.count("*").alias("credits"),
            F.count_if(F.col("type") == MOVIE).alias("movies"),
            F.count_if("is_known_for").alias("known_for"),
            F.sum("num_votes").alias("total_votes"),
            F.sum("average_rating").alias("rating_sum"),
            F.count("average_rating").alias("rated"),
            F.max("average_rating").alias("best_rating"),
            deterministic_max_by("tconst", "average_rating").alias("best_tconst"),
        )
    )
    per_person = per_role.groupBy("person_id").agg(
        deterministic_max_by("role", "credits").alias("main_role"),
        deterministic_max_by("best_tconst", "best_rating").alias("best_tconst"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS),
    )
    return (
        catalog["persons"]
        .join(per_person, "person_id", "left")
        .select(
            "nconst", "name", *_COUNT_COLUMNS, "avg_rating", "best_tconst", "main_role"
        )
        .fillna(0, list(_COUNT_COLUMNS))
    )


def person_career_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the career datamart with one row per person, including those with no credits.

    `target` is a directory, `table:DATABASE` or `jdbc`.
    """
    summary = aggregate_careers(read_catalog(spark, data_dir))
    return open_target(spark, target).overwrite("dm_person_careers", summary)
