"""Pairs of people who collaborate frequently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.overlap import OverlapThreshold, overlapping_sets
from creditroll.plans.catalog import views
from creditroll.runtime.scratch import materialise
from creditroll.schema import DIRECTOR, MOVIE, ACTING_ROLES
from creditroll.sources.tables import read_catalog


def frequent_collaborators(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Return all pairs of people who share at least `min_shared` titles, in any role.

    `jaccard` is the Jaccard similarity of their sets of titles. The result is exact: every title is
    counted, regardless of crew size.
    """
    credits_df = read_catalog(spark, data_dir)["person_content"]
    person_titles_df = credits_df.selectExpr(
        "person_id AS set_id", "content_id AS item"
    )
    return overlapping_sets(person_titles_df, OverlapThreshold(min_shared)).selectExpr(
        "set_a AS person_a",
        "set_b AS person_b",
        "shared AS shared_contents",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def director_actor_pairs(
    spark: SparkSession, data_dir: str, min_movies: int = 2
) -> DataFrame:
    """Return director-actor pairs sharing at least `min_movies` movies, with the average rating.

    Two people who also work together with their roles swapped form a separate pair. The average
    ignores unrated movies.
    """
    catalog = read_catalog(spark, data_dir)
    movies_df = catalog["contents"].filter(F.col("type") == MOVIE)
    credits_df = views.get_credits_by_role(catalog, [DIRECTOR, *ACTING_ROLES])
    credits_df = views.join_contents(
        catalog, credits_df, movies_df.select("content_id", "average_rating")
    )
    # A person who both directs and acts has two sets of titles, which are matched separately.
    person_titles_df = views.join_persons(catalog, credits_df, "nconst").selectExpr(
        f"struct(role <> '{DIRECTOR}' AS performs, nconst) AS set_id",
        "content_id AS item",
        "average_rating AS rating_sum",
        "int(average_rating IS NOT NULL) AS rated",
    )
    pairs_df = overlapping_sets(
        materialise(person_titles_df),
        OverlapThreshold(min_movies),
        sums=["rating_sum", "rated"],
        side="set_id.performs",
    )
    return pairs_df.selectExpr(
        "set_a.nconst AS director_nconst",
        "set_b.nconst AS actor_nconst",
        "shared AS movies",
        "try_divide(rating_sum, rated) AS avg_rating",
    )
