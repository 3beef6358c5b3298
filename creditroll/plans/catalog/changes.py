"""Track changes to already loaded titles, which the insert-only catalogue does not capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll import feed
from creditroll.operators.keyed import last_per_key
from creditroll.operators.periods import build_validity_periods
from creditroll.plans.catalog import normalise
from creditroll.runtime.scratch import resolve_output_dir
from creditroll.sources.store import TableStore
from creditroll.sources.tables import read_catalog, read_updates
from creditroll.sources.targets import open_parquet_target

RATINGS_TABLE = "title_ratings"

COMPARED_COLUMNS = (
    "type",
    "primary_title",
    "original_title",
    "runtime_minutes",
    "average_rating",
    "num_votes",
)


def merge_ratings(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge raw updates into each title's rating and vote count, recording the `action` taken.

    Rows keep the `changed_at` and `update_id` of the update that set them, so a late or duplicate
    update cannot overwrite a newer one, even in a later run.
    """
    state = F.struct("changed_at", "update_id", "average_rating", "num_votes")
    parsed_updates = feed.parse_title_updates(updates, ["avg_rating", "num_votes"])
    latest_updates = last_per_key(parsed_updates, ["tconst"], feed.RECENCY_ORDER_SQL)
    latest_updates = latest_updates.withColumnRenamed("avg_rating", "average_rating")

    # Structs compare field by field with nulls lowest, so the greater one is the more recent.
    latest_state = F.greatest("old", "new")
    is_unchanged = F.expr(
        "(old.average_rating, old.num_votes) = (kept.average_rating, kept.num_votes)"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        current.select("tconst", state.alias("old"))
        .join(latest_updates.select("tconst", state.alias("new")), "tconst", "full")
        .withColumn("kept", latest_state)
        .select("tconst", "kept.*", action.alias("action"))
    )


def upsert_title_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each title's latest rating and vote count into a table seeded from the catalogue.

    Updates are ordered by change time, so vote counts can decrease. Updates missing the change
    time, rating or vote count are ignored. `action` is `inserted`, `updated` or `unchanged`.
    """
    store = TableStore(spark, resolve_output_dir(spark, output_dir))
    if RATINGS_TABLE in store:
        current = store.read(RATINGS_TABLE)
    else:
        current = read_catalog(spark, data_dir)["contents"].selectExpr(
            "*", "timestamp(NULL) AS changed_at", "bigint(NULL) AS update_id"
        )
    with store.publish() as transaction:
        merged = transaction.replace(
            RATINGS_TABLE, merge_ratings(current, read_updates(spark, data_dir))
        )
    return merged.select(
        "tconst", "average_rating", "num_votes", "changed_at", "action"
    )


def rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each title's rating history (SCD Type 2), ordered by event time, not arrival time.

    Consecutive equal ratings form one `version`. Each period ends where the next begins, and the
    current one has a null `valid_to`. Timestamp ties go to the highest `update_id`.
    """
    observations = (
        feed.parse_title_updates(read_updates(spark, data_dir), ["avg_rating"])
        .groupBy("tconst", "changed_at")
        .agg(F.max_by("avg_rating", "update_id").alias("average_rating"))
    )
    history = build_validity_periods(
        observations, "tconst", "changed_at", "average_rating"
    )
    return open_parquet_target(spark, output_dir).overwrite("rating_history", history)


def feed_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each title's stored values with the feed and list the columns that differ.

    Loads never update a stored title, so this measures how stale the catalogue is. `status` is
    `same`, `changed`, `feed_only` or `stored_only`.
    """
    stored = read_catalog(spark, data_dir)["contents"]
    incoming = normalise.normalise_contents(spark, data_dir)

    values = F.struct(*COMPARED_COLUMNS)
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "feed_only")
        .when(new.isNull(), "stored_only")
        .when(old == new, "same")
        .otherwise("changed")
    )
    changed_cols = (
        F.when(
            (F.col("status") == "changed") & ~old[column].eqNullSafe(new[column]),
            column,
        )
        for column in COMPARED_COLUMNS
    )
    return (
        stored.select("tconst", values.alias("old"))
        .join(incoming.select("tconst", values.alias("new")), "tconst", "full")
        .withColumn("status", status)
        .select(
            "tconst",
            "status",
            F.array_compact(F.array(*changed_cols)).alias("changed_columns"),
        )
    )
