"""Reports on people's professions, credited roles and characters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.joins import lookup_join
from creditroll.operators.keyed import deterministic_max_by
from creditroll.plans.catalog import views
from creditroll.sources.tables import read_catalog


def profession_role_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and credits by declared profession and credited role, using null for none.

    Credits are pre-aggregated by person and role before the join, so the fan-out per person is
    bounded by the profession dimension regardless of their number of credits.
    """
    catalog = read_catalog(spark, data_dir)
    professions_df = catalog["professions"].selectExpr(
        "profession_id", "name AS profession"
    )
    person_professions_df = lookup_join(
        catalog["person_profession"], professions_df, "profession_id"
    ).distinct()
    content_ids_df = catalog["contents"].select("content_id")
    credit_counts_df = (
        views.join_contents(catalog, views.get_credits_by_role(catalog), content_ids_df)
        .groupBy("person_id", F.col("role").alias("role_name"))
        .agg(F.count("*").alias("credits"))
    )
    return (
        catalog["persons"]
        .join(person_professions_df, "person_id", "left")
        .join(credit_counts_df, "person_id", "left")
        .groupBy("profession", "role_name")
        .agg(
            F.count("*").alias("persons"),
            F.expr("coalesce(sum(credits), 0) AS credits"),
        )
    )


def recurring_characters(
    spark: SparkSession, data_dir: str, min_titles: int = 2
) -> DataFrame:
    """Find people credited with the same character name in at least `min_titles` titles.

    This identifies series and franchises. Each row has the title count, total votes and most voted
    title.
    """
    catalog = read_catalog(spark, data_dir)
    credits_df = (
        catalog["person_content"]
        .select("person_id", "content_id", "characters")
        .dropna()
    )
    contents_df = catalog["contents"].select("content_id", "tconst", "num_votes")
    characters_df = (
        views.join_contents(catalog, credits_df, contents_df)
        .withColumn("character_name", F.explode(F.array_distinct("characters")))
        .filter("character_name <> ''")
        .groupBy("person_id", "character_name")
        .agg(
            F.count("*").alias("contents"),
            F.sum("num_votes").alias("total_votes"),
            deterministic_max_by("tconst", "num_votes").alias("top_tconst"),
        )
        .filter(F.col("contents") >= min_titles)
    )
    return views.join_persons(catalog, characters_df, "nconst").select(
        "nconst", "character_name", "contents", "total_votes", "top_tconst"
    )
