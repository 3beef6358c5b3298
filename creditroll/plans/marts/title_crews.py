"""Directors and writers per title, extracted from feed columns that the catalogue drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.functions import cells
from creditroll.operators.joins import lookup_join
from creditroll.operators.keyed import last_per_key
from creditroll.plans.catalog import normalise
from creditroll.runtime.scratch import materialise
from creditroll.schema import DIRECTOR
from creditroll.sources.tables import read_catalog
from creditroll.sources.targets import open_target

CREWS_TABLE = "title_crews"


def complete_title_crews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the table of every title's listed directors and writers.

    `credited_role` is the person's role in that title's credits, or null if they are not credited.
    `name` comes from the catalogue, falling back to the person's latest name in the feed.
    `target` is a directory, `table:DATABASE` or `jdbc`.
    """
    valid_df = normalise.read_valid_feed(spark, data_dir)
    crews_df = materialise(extract_crews(valid_df))
    stored_names_df = read_catalog(spark, data_dir)["persons"].selectExpr(
        "nconst", "name AS stored_name"
    )
    names_df = _get_latest_value(valid_df, ["nconst"], "primary_name").join(
        stored_names_df, "nconst", "full"
    )
    roles_df = _get_latest_value(valid_df, ["tconst", "nconst"], "category")
    crew_roles_df = crews_df.join(roles_df, ["tconst", "nconst"], "left")
    enriched_df = lookup_join(
        crew_roles_df, names_df, "nconst", "left", skew_of=crews_df
    ).selectExpr(
        "tconst",
        "nconst",
        "crew_role",
        "coalesce(stored_name, primary_name) AS name",
        "category AS credited_role",
    )
    return open_target(spark, target).overwrite(CREWS_TABLE, enriched_df)


def extract_crews(feed_df: DataFrame) -> DataFrame:
    """Return the distinct (`tconst`, `crew_role`, `nconst`) rows.

    Crew lists repeat on every row of a title, so they are deduplicated before being exploded.
    """
    unpivot_expr = (
        f"stack(2, '{DIRECTOR}', directors, 'writer', writers) AS (crew_role, people)"
    )
    return (
        feed_df.select("tconst", "directors", "writers")
        .distinct()
        .selectExpr("tconst", unpivot_expr)
        .select(
            "tconst", "crew_role", F.explode(cells.tokens("people")).alias("nconst")
        )
        .filter("nconst <> ''")
        .distinct()
    )


def _get_latest_value(
    feed_df: DataFrame, key_cols: list[str], value_col: str
) -> DataFrame:
    candidates_df = normalise.deduplicate_per_batch(feed_df, [*key_cols, value_col])
    return last_per_key(candidates_df, key_cols, "line_no").drop("line_no")
