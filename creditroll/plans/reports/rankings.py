"""Rankings of the catalogue's titles, people and genres.

Ordering is deterministic: ties are broken by natural key, and means are compared at six decimals
so floating-point summation order cannot affect a rank. Null ratings sort as the highest value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.ordering import rank_rows, take_top_n, top_per_group
from creditroll.plans.catalog import views
from creditroll.schema import DIRECTOR, MOVIE, ACTING_ROLES, POPULAR_VOTES_THRESHOLD
from creditroll.sources.tables import read_catalog


def filter_popular_movies(
    contents: DataFrame,
    min_votes: int = POPULAR_VOTES_THRESHOLD,
    title_type: str = MOVIE,
) -> DataFrame:
    """Return titles of `title_type` with strictly more than `min_votes` votes."""
    return contents.filter(
        (F.col("type") == title_type) & (F.col("num_votes") > min_votes)
    )


def get_top_rated(contents: DataFrame, limit: int = 250) -> DataFrame:
    return take_top_n(contents, [F.desc_nulls_first("average_rating"), "tconst"], limit)


def movies_top250(
    spark: SparkSession,
    data_dir: str,
    limit: int = 250,
    min_votes: int = POPULAR_VOTES_THRESHOLD,
    title_type: str = MOVIE,
) -> DataFrame:
    """Return the top-rated movies above a vote threshold.

    A movie needs strictly more than `min_votes` votes. Qualifying movies with a null rating rank
    first.
    """
    movies_df = filter_popular_movies(
        read_catalog(spark, data_dir)["contents"], min_votes, title_type
    )
    return get_top_rated(
        movies_df.select("tconst", "primary_title", "average_rating"), limit
    )


def top_worst_actors(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the actors and actresses whose titles have the lowest mean rating.

    All title types count, and one credit is enough to qualify. Unrated titles are excluded from the
    mean, and people with only unrated titles rank last. People sharing a name rank separately.
    """
    catalog = read_catalog(spark, data_dir)
    ratings_df = catalog["contents"].select("content_id", "average_rating")
    avg_ratings_df = (
        views.join_contents(
            catalog, views.get_credits_by_role(catalog, ACTING_ROLES), ratings_df
        )
        .groupBy("person_id")
        .agg(F.avg("average_rating").alias("avg_rating"))
        .join(catalog["persons"], "person_id")
        .select("nconst", "name", "avg_rating")
    )
    return take_top_n(
        avg_ratings_df, [F.round("avg_rating", 6).asc_nulls_last(), "nconst"], limit
    )


def top_directors_by_movies(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    role: str = DIRECTOR,
    title_type: str = MOVIE,
) -> DataFrame:
    """Return the people with the most movie credits in `role` (director by default).

    The catalogue stores one role per person and title, so a movie counts only if this role was kept
    during deduplication; `audit_lost_roles` reports the dropped roles.
    """
    catalog = read_catalog(spark, data_dir)
    movies_df = (
        catalog["contents"].filter(F.col("type") == title_type).select("content_id")
    )
    counts_df = (
        views.join_contents(
            catalog, views.get_credits_by_role(catalog, [role]), movies_df
        )
        .groupBy("person_id")
        .agg(F.count("*").alias("number_of_movies"))
        .join(catalog["persons"], "person_id")
        .select("nconst", "name", "number_of_movies")
    )
    return take_top_n(counts_df, [F.desc("number_of_movies"), "nconst"], limit)


def most_popular_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres by title count.

    Titles of every type count once in each of their genres. Genres without titles are omitted.
    """
    catalog = read_catalog(spark, data_dir)
    counts_df = (
        views.genre_links(catalog)
        .join(catalog["contents"], "content_id", "left_semi")
        .groupBy("genre")
        .agg(F.count("*").alias("number_of_contents"))
    )
    return rank_rows(counts_df, [F.desc("number_of_contents"), "genre"])


def weighted_top250(
    spark: SparkSession,
    data_dir: str,
    limit: int = 250,
    prior_votes: int = POPULAR_VOTES_THRESHOLD,
) -> DataFrame:
    """Return the top movies by Bayesian average, weighting the global mean by `prior_votes`.

    This replaces the hard vote threshold of `movies_top250`: ratings with few votes shrink towards
    the mean, but every rated movie with votes is eligible.
    """
    movies_df = (
        read_catalog(spark, data_dir)["contents"]
        .filter(f"type = '{MOVIE}' AND average_rating IS NOT NULL AND num_votes > 0")
        .select("tconst", "primary_title", "average_rating", "num_votes")
    )
    global_mean = movies_df.agg(F.avg("average_rating")).scalar()
    votes = F.col("num_votes").cast("double")
    weighted_rating = (votes * F.col("average_rating") + prior_votes * global_mean) / (
        votes + prior_votes
    )
    order_by = [F.round("weighted_rating", 6).desc(), "tconst"]
    return take_top_n(
        movies_df.withColumn("weighted_rating", weighted_rating), order_by, limit
    )


def top_movies_per_genre(
    spark: SparkSession,
    data_dir: str,
    limit: int = 10,
    min_votes: int = POPULAR_VOTES_THRESHOLD,
) -> DataFrame:
    """Return each genre's top-rated movies above a vote threshold.

    A movie is ranked in each of its genres. Unlike in `movies_top250`, unrated movies are excluded.
    """
    catalog = read_catalog(spark, data_dir)
    movies_df = filter_popular_movies(catalog["contents"], min_votes).filter(
        "average_rating IS NOT NULL"
    )
    genre_movies_df = views.genre_links(catalog).join(movies_df, "content_id")
    return top_per_group(
        genre_movies_df, ["genre"], [F.desc("average_rating"), "tconst"], limit
    ).select("genre", "rank", "tconst", "primary_title", "average_rating", "num_votes")


def worst_actors_per_genre(
    spark: SparkSession, data_dir: str, limit: int = 10, min_titles: int = 3
) -> DataFrame:
    """Return the actors and actresses with the lowest mean rating in each genre.

    Requiring `min_titles` rated titles in the genre prevents one outlier from determining a rank.
    """
    catalog = read_catalog(spark, data_dir)
    ratings_df = catalog["contents"].select("content_id", "average_rating").dropna()
    genre_ratings_df = views.genre_links(catalog).join(ratings_df, "content_id")
    avg_ratings_df = (
        views.join_contents(
            catalog, views.get_credits_by_role(catalog, ACTING_ROLES), genre_ratings_df
        )
        .groupBy("genre", "person_id")
        .agg(
            F.count("*").alias("rated_contents"),
            F.avg("average_rating").alias("avg_rating"),
        )
        .filter(F.col("rated_contents") >= min_titles)
        .join(catalog["persons"], "person_id")
    )
    return top_per_group(
        avg_ratings_df, ["genre"], [F.round("avg_rating", 6), "nconst"], limit
    ).select("genre", "rank", "nconst", "name", "rated_contents", "avg_rating")
