"""Detection of likely duplicate titles and people."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions import text
from creditroll.operators.joins import lookup_join
from creditroll.operators.keyed import deterministic_max_by
from creditroll.operators.minhash import find_similar_texts
from creditroll.sources.tables import read_catalog


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of distinct title names with a trigram Jaccard similarity of at least 0.8.

    Reported similarities are exact. The false negative rate is under 1% for pairs at the threshold,
    and much lower for more similar pairs.
    """
    names_df = (
        read_catalog(spark, data_dir)["contents"]
        .groupBy(text.lower_case("primary_title").alias("name"))
        .agg(F.count("*").alias("contents"))
    )
    return find_similar_texts(names_df, "name", Fraction(4, 5)).selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "jaccard",
        "a.contents AS contents_a",
        "b.contents AS contents_b",
    )


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people with the same birth year and name, ignoring case and whitespace.

    `keep_nconst` is the record with the most credits in each group. This strict rule is easy to
    verify manually; `resolve_person_identities` also handles misspellings and merges records.
    """
    catalog = read_catalog(spark, data_dir)
    match_keys = ["name_key", "birth_year"]
    persons_df = (
        catalog["persons"]
        .select(
            "person_id", "nconst", text.name_key("name").alias("name_key"), "birth_year"
        )
        .filter("birth_year IS NOT NULL AND name_key <> ''")
    )
    credit_counts_df = (
        catalog["person_content"]
        .groupBy("person_id")
        .agg(F.count("*").alias("credits"))
    )
    members_df = persons_df.join(credit_counts_df, "person_id", "left").fillna(
        0, ["credits"]
    )
    duplicate_groups_df = (
        members_df.groupBy(*match_keys)
        .agg(
            F.count("*").alias("group_size"),
            deterministic_max_by("nconst", "credits").alias("keep_nconst"),
        )
        .filter("group_size > 1")
    )
    return lookup_join(
        members_df, duplicate_groups_df, match_keys, skew_of=persons_df
    ).select("nconst", *match_keys, "group_size", "credits", "keep_nconst")
