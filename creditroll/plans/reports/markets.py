"""Reports on the catalogue's localisation coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.joins import lookup_join
from creditroll.operators.ordering import with_row_number
from creditroll.runtime.scratch import materialise
from creditroll.sources.tables import read_catalog


def regional_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each region's share of titles with a local name, and its most voted missing title.

    Titles are ranked by votes once. A region's top missing title is then the first gap in its
    ranks, which can be found from its own rows without a cross join of regions and titles.
    """
    catalog = read_catalog(spark, data_dir)
    contents_df = catalog["contents"].select(
        "content_id", "tconst", "primary_title", "num_votes"
    )
    total_contents = contents_df.count()
    contents_df = with_row_number(contents_df, "place", [F.desc("num_votes"), "tconst"])
    titles_df = (
        catalog["titles"]
        .select("content_id", "name", "region")
        .fillna("None", ["region"])
    )
    covered_df = materialise(
        lookup_join(
            titles_df,
            contents_df.select("content_id", "primary_title", "place"),
            "content_id",
        )
        .groupBy("region", "place")
        .agg(
            F.count("*").alias("titles"),
            F.expr("bool_or(name <> primary_title) AS renamed"),
        )
    )
    metrics_df = covered_df.groupBy("region").agg(
        F.sum("titles").alias("titles"),
        F.count("*").alias("contents"),
        F.count_if("renamed").alias("renamed_contents"),
        (F.count("*") / total_contents).alias("coverage"),
    )
    gaps_df = _find_first_free_position(covered_df).join(contents_df, "place")
    return metrics_df.join(
        gaps_df.selectExpr("region", "tconst AS top_missing_tconst"), "region", "left"
    )


def _find_first_free_position(covered_df: DataFrame) -> DataFrame:
    """Return the first missing rank per region, which is either 1 or an existing rank plus 1."""
    return (
        covered_df.selectExpr(
            "region",
            "stack(3, place, true, place + 1, false, 1L, false) AS (place, taken)",
        )
        .groupBy("region", "place")
        .agg(F.bool_or("taken").alias("taken"))
        .filter("NOT taken")
        .groupBy("region")
        .agg(F.min("place").alias("place"))
    )
