"""Catalogue joins shared by several jobs. Each join drops orphaned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditroll.operators.joins import lookup_join
from creditroll.sources.tables import Catalog


def get_credits_by_role(
    catalog: Catalog, roles: Sequence[str] | None = None, columns: Sequence[str] = ()
) -> DataFrame:
    """Return `person_id`, `content_id`, `role` and `columns` for credits in `roles` (or all)."""
    role_lookup = catalog["professions"].selectExpr(
        "profession_id AS person_profession_id", "name AS role"
    )
    if roles is not None:
        role_lookup = role_lookup.filter(F.col("role").isin(*roles))
    credits = catalog["person_content"].select(
        "person_id", "content_id", "person_profession_id", *columns
    )
    return lookup_join(credits, role_lookup, "person_profession_id").drop(
        "person_profession_id"
    )


def join_contents(
    catalog: Catalog, credits: DataFrame, contents: DataFrame
) -> DataFrame:
    """Join rows derived from credits to `contents`, handling skew on `content_id`."""
    return lookup_join(
        credits, contents, "content_id", skew_of=catalog["person_content"]
    )


def join_persons(catalog: Catalog, credits: DataFrame, *columns: str) -> DataFrame:
    """Join rows derived from credits to `columns` of persons, handling skew on `person_id`."""
    persons = catalog["persons"].selectExpr("person_id", *columns)
    return lookup_join(credits, persons, "person_id", skew_of=catalog["person_content"])


def genre_links(catalog: Catalog) -> DataFrame:
    """Return `content_id` and the `genre` name for every link to an existing genre."""
    genre_lookup = catalog["genres"].selectExpr("genre_id", "name AS genre")
    return lookup_join(catalog["content_genre"], genre_lookup, "genre_id").drop(
        "genre_id"
    )


def collect_genre_lists(catalog: Catalog) -> DataFrame:
    """Collect a sorted `genres` array per `content_id`, bounded by the genre dimension's size."""
    genres = F.sort_array(F.collect_list("genre")).alias("genres")
    return genre_links(catalog).groupBy("content_id").agg(genres)
