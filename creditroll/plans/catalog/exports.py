"""Export the catalogue for downstream consumers as a wide CSV feed or JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll import feed
from creditroll.functions.cells import NULL_TOKEN
from creditroll.functions.csv_lines import CSV_OPTIONS
from creditroll.operators.joins import lookup_join, grid_salted_join
from creditroll.operators.keyed import union_all
from creditroll.plans.catalog import views
from creditroll.runtime.scratch import resolve_output_dir
from creditroll.schema import DIRECTOR
from creditroll.sources.tables import Catalog, read_catalog

WIDE_FEED_COLUMNS = {
    "title_id": "bigint",
    "title": "string",
    "region": "string",
    "tconst": "string",
    "primary_title": "string",
    "genres": "string",
    "num_votes": "bigint",
    "nconst": "string",
    "category": "string",
    "primary_name": "string",
}

# Quoted fields may contain newlines, so these files are not splittable. Keep each one small.
_ROWS_PER_CSV_FILE = 1_000_000


def build_wide_feed(catalog: Catalog) -> DataFrame:
    """Denormalise the catalogue to one row per (alternative title, credit) pair of each content."""
    contents = (
        catalog["contents"]
        .join(views.collect_genre_lists(catalog), "content_id", "left")
        .withColumn("genres", F.array_join("genres", ","))
        .select("content_id", "tconst", "primary_title", "genres", "num_votes")
    )
    titles = catalog["titles"].selectExpr(
        "content_id", "title_id", "name AS title", "region"
    )
    credits = views.join_persons(
        catalog, views.get_credits_by_role(catalog), "nconst", "name"
    ).selectExpr("content_id", "nconst", "role AS category", "name AS primary_name")
    titles = lookup_join(titles, contents, "content_id")
    skew_sources = catalog["person_content"], catalog["titles"]
    return grid_salted_join(credits, titles, "content_id", skew_of=skew_sources).select(
        *WIDE_FEED_COLUMNS
    )


def export_wide_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalogue as a wide CSV feed and return the rows read back from it.

    Each title yields one row per (alternative name, credit) pair, and none if it lacks either.
    Files have a header and use RFC 4180 quoting. All missing strings are read back as null.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/wide_feed"
    options = {**CSV_OPTIONS, "header": "true", "nullValue": NULL_TOKEN}
    df = feed.normalize_nulls(build_wide_feed(read_catalog(spark, data_dir)))
    df.write.options(**options, maxRecordsPerFile=_ROWS_PER_CSV_FILE).csv(
        path, mode="overwrite"
    )
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in WIDE_FEED_COLUMNS.items()
    )
    return spark.read.options(**options).csv(
        path, schema, multiLine=True, mode="FAILFAST"
    )


def build_title_documents(catalog: Catalog) -> DataFrame:
    """Build one nested row per content. Only its distinct array entries are sent to one task."""
    names = catalog["titles"].select("content_id", "name").distinct()
    directors = views.join_persons(
        catalog, views.get_credits_by_role(catalog, [DIRECTOR]), "nconst"
    )
    array_sources = {
        "genres": views.genre_links(catalog).select("content_id", "genre"),
        "alternative_names": names,
        "directors": directors.select("content_id", "nconst"),
    }
    entries = union_all(
        df.toDF("content_id", "entry").withColumn("list", F.lit(name))
        for name, df in array_sources.items()
    )
    arrays = entries.groupBy("content_id").agg(
        *(
            F.expr(f"collect_list(if(list = '{name}', entry, NULL)) AS {name}")
            for name in array_sources
        )
    )
    crew = views.join_persons(
        catalog, catalog["person_content"].select("person_id", "content_id")
    )
    return (
        catalog["contents"]
        .join(arrays, "content_id", "left")
        .join(crew.groupBy("content_id").count(), "content_id", "left")
        .selectExpr(
            "tconst",
            "primary_title",
            "average_rating",
            *(
                f"coalesce(sort_array({name}), array()) AS {name}"
                for name in array_sources
            ),
            "coalesce(count, 0) AS crew_size",
        )
    )


def export_title_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON line per title with its genres, alternative names and directors.

    The documents are suitable for a search index or cache. Arrays are sorted, and empty rather
    than null. `crew_size` counts credits in any role that reference an existing person.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/title_documents"
    documents = build_title_documents(read_catalog(spark, data_dir))
    documents.write.json(path, mode="overwrite", ignoreNullFields=False)
    return spark.read.json(path, documents.schema, mode="FAILFAST")
