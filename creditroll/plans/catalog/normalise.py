"""Normalise valid feed rows into the catalogue's tables, still using natural keys.

The feed repeats every title and person. Deduplication keeps the last row for a content, person or
credit, the first row for an alternative title, and the union of list values. Columns are cast only
after deduplication.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll import feed
from creditroll.functions import cells
from creditroll.operators.keyed import first_per_key, last_per_key
from creditroll.sources.tables import read_feed

CONTENT_COLUMNS = (
    "title_type",
    "primary_title",
    "original_title",
    "runtime_minutes",
    "avg_rating",
    "num_votes",
)
PERSON_COLUMNS = ("primary_name", "birth_year", "death_year")
TITLE_COLUMNS = (
    "title",
    "types",
    "region",
    "language",
    "attributes",
    "is_original_title",
)
CREDIT_COLUMNS = ("category", "job", "characters", "known_for_titles")

# Deduplication key for alternative titles. In this key, a missing value equals the string 'None'.
TITLE_KEY = (
    "tconst",
    "title",
    *(
        f"coalesce({cells.text_sql(column)}, 'None')"
        for column in ("types", "region", "language")
    ),
)


@dataclass(frozen=True)
class RowOrder:
    """The columns that order feed rows for deduplication.

    With a `delivery` (batch) column, earlier batches take precedence and `position` only orders
    rows within a batch. A single pass is then equivalent to loading the batches sequentially.
    `has_copies` indicates that duplicate rows may share the same position.
    """

    position: str = "line_no"
    delivery: str | None = None
    has_copies: bool = False

    @property
    def delivery_columns(self) -> list[str]:
        return [self.delivery] if self.delivery else []

    @property
    def columns(self) -> list[str]:
        return [*self.delivery_columns, self.position]

    @property
    def first_wins(self) -> str:
        return (
            f"struct({self.delivery}, {self.position})"
            if self.delivery
            else self.position
        )

    @property
    def last_wins(self) -> str:
        return (
            f"struct(~{self.delivery}, {self.position})"
            if self.delivery
            else self.position
        )


FEED_ORDER = RowOrder()


def deduplicate_per_batch(
    df: DataFrame, columns: Sequence[str], order: RowOrder = FEED_ORDER
) -> DataFrame:
    """Deduplicate on `columns` within each batch, keeping the last position.

    Picking one row per key requires a sort for string columns. This hash aggregation reduces the
    number of rows to sort.
    """
    last_position = F.max(order.position).alias(order.position)
    return df.groupBy(*order.delivery_columns, *columns).agg(last_position)


def select_content_rows(df: DataFrame, order: RowOrder = FEED_ORDER) -> DataFrame:
    """Reduce the feed to the rows needed to extract contents, content genres and genres."""
    return deduplicate_per_batch(df, ["tconst", "genres", *CONTENT_COLUMNS], order)


def select_person_rows(df: DataFrame, order: RowOrder = FEED_ORDER) -> DataFrame:
    """Reduce the feed to the rows needed to extract persons, person professions and professions."""
    columns = ["nconst", "primary_professions", "category", *PERSON_COLUMNS]
    return deduplicate_per_batch(df, columns, order)


def extract_contents(df: DataFrame, order: RowOrder = FEED_ORDER) -> DataFrame:
    """Return the last row per title. Nulls are kept, except that `num_votes` defaults to 0."""
    candidates = df.select(*order.columns, "tconst", *CONTENT_COLUMNS)
    return (
        feed.cast_feed_columns(last_per_key(candidates, ["tconst"], order.last_wins))
        .withColumn("num_votes", F.expr("coalesce(num_votes, 0)"))
        .withColumnsRenamed({"title_type": "type", "avg_rating": "average_rating"})
    )


def extract_persons(df: DataFrame, order: RowOrder = FEED_ORDER) -> DataFrame:
    """Return the last row per person across all titles."""
    candidates = df.select(*order.columns, "nconst", *PERSON_COLUMNS)
    deduplicated = last_per_key(candidates, ["nconst"], order.last_wins)
    return feed.cast_feed_columns(deduplicated).withColumnRenamed(
        "primary_name", "name"
    )


def extract_titles(df: DataFrame, order: RowOrder = FEED_ORDER) -> DataFrame:
    """Return the first row per `TITLE_KEY`. Rows differing only in `attributes` are duplicates."""
    candidates = df.select(*order.columns, "tconst", *TITLE_COLUMNS)
    deduplicated = first_per_key(candidates, TITLE_KEY, order.first_wins)
    return feed.cast_feed_columns(deduplicated).withColumnsRenamed(
        {"title": "name", "types": "type"}
    )


def extract_credits(df: DataFrame, order: RowOrder = FEED_ORDER) -> DataFrame:
    """Return the last row per person and title, dropping earlier roles in the same title."""
    key = ["tconst", "nconst"]
    candidates = df.select(*order.columns, *key, *CREDIT_COLUMNS)
    is_known_for = F.array_contains(cells.tokens("known_for_titles"), F.col("tconst"))
    return last_per_key(candidates, key, order.last_wins).select(
        *order.columns,
        *key,
        F.col("category").alias("profession"),
        cells.text("job").alias("person_job"),
        cells.characters_sliced("characters").alias("characters"),
        is_known_for.eqNullSafe(True).alias("is_known_for"),
    )


def extract_content_genres(df: DataFrame) -> DataFrame:
    return df.select(
        "tconst", F.explode(cells.tokens("genres")).alias("genre")
    ).distinct()


def extract_person_professions(df: DataFrame) -> DataFrame:
    profession = F.explode(cells.tokens("primary_professions")).alias("profession")
    return df.select("nconst", profession).distinct()


def extract_genres(df: DataFrame) -> DataFrame:
    genre_lists = df.select("genres").distinct()
    return genre_lists.select(
        F.explode(cells.tokens("genres")).alias("name")
    ).distinct()


def extract_professions(df: DataFrame) -> DataFrame:
    """Combine primary professions and credited roles into one dimension."""
    primary_professions = F.coalesce(cells.tokens("primary_professions"), F.array())
    names = F.explode(F.concat(primary_professions, F.array("category"))).alias("name")
    return (
        df.select("primary_professions", "category").distinct().select(names).distinct()
    )


def read_valid_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.filter_valid_rows(read_feed(spark, data_dir))


def normalise_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per title, from its last valid feed row."""
    df = deduplicate_per_batch(
        read_valid_feed(spark, data_dir), ["tconst", *CONTENT_COLUMNS]
    )
    return extract_contents(df).drop("line_no")


def normalise_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per person, from their last valid feed row."""
    df = deduplicate_per_batch(
        read_valid_feed(spark, data_dir), ["nconst", *PERSON_COLUMNS]
    )
    return extract_persons(df).drop("line_no")


def normalise_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct alternative titles, each from its first valid feed row."""
    return extract_titles(read_valid_feed(spark, data_dir))


def normalise_person_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one credit per person and title, with its role, characters and known-for flag."""
    return extract_credits(read_valid_feed(spark, data_dir)).drop("line_no")


def normalise_content_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (title, genre) pairs across all valid feed rows."""
    return extract_content_genres(
        read_valid_feed(spark, data_dir).select("tconst", "genres").distinct()
    )


def normalise_person_profession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (person, primary profession) pairs across all valid feed rows."""
    profession_lists = (
        read_valid_feed(spark, data_dir)
        .select("nconst", "primary_professions")
        .distinct()
    )
    return extract_person_professions(profession_lists)
