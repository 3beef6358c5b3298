"""Value-level data quality audits. Each uses one scan and shuffles only findings or aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.feed import COLUMN_PARSERS
from creditroll.functions import cells
from creditroll.sources.tables import read_feed

# Columns that the feed's producer declares as non-nullable.
REQUIRED_COLUMNS = (
    "ordering_x",
    "title",
    "is_original_title",
    "tconst",
    "title_type",
    "primary_title",
    "original_title",
    "runtime_minutes",
    "avg_rating",
    "num_votes",
    "ordering_y",
    "nconst",
    "category",
    "primary_name",
    "birth_year",
    "primary_professions",
    "known_for_titles",
)

# Length limits of the bounded text columns when the catalogue is stored in a SQL database.
MAX_COLUMN_LENGTHS = {
    "region": 10,
    "language": 10,
    "types": 128,
    "tconst": 128,
    "title_type": 128,
    "nconst": 128,
    "category": 128,
    "primary_name": 128,
}
MAX_TOKEN_LENGTHS = {"genres": 128, "primary_professions": 128}


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each required column.

    Nulls, empty strings and null tokens are counted separately, because they indicate different
    upstream problems. `first_line_no` points to an example.
    """
    stats_exprs = ", ".join(
        f"""struct('{column}' AS column_name,
                   count_if({column} IS NULL) AS null_cells,
                   count_if({column} = '') AS empty_cells,
                   count_if({column} = r'{cells.NULL_TOKEN}') AS token_cells,
                   min(if({cells.text_sql(column)} IS NULL, line_no, NULL)) AS first_line_no)"""
        for column in REQUIRED_COLUMNS
    )
    totals_df = read_feed(spark, data_dir).selectExpr(
        f"array({stats_exprs}) AS findings"
    )
    return totals_df.select(F.inline("findings"))


def audit_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values or list elements that exceed their column's length limit.

    Parquet accepts strings of any length, so loads keep these values. Run this before mirroring the
    catalogue to a SQL database, which would reject them. Lengths are in code points.
    """
    max_lengths = MAX_COLUMN_LENGTHS | MAX_TOKEN_LENGTHS
    length_exprs = {column: f"length({column})" for column in MAX_COLUMN_LENGTHS} | {
        column: f"array_max(transform(split({column}, ','), token -> length(token)))"
        for column in MAX_TOKEN_LENGTHS
    }
    stack_args = ", ".join(
        f"'{column}', {length_exprs[column]}, {limit}"
        for column, limit in max_lengths.items()
    )
    # Pre-filter on byte length, which is free to read and an upper bound on the code point count.
    may_exceed_limit = " OR ".join(
        f"octet_length({column}) > {limit}" for column, limit in max_lengths.items()
    )
    return (
        read_feed(spark, data_dir)
        .filter(may_exceed_limit)
        .selectExpr(
            "line_no",
            f"stack({len(max_lengths)}, {stack_args}) AS (column_name, actual_length, max_length)",
        )
        .filter("actual_length > max_length")
    )


def audit_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values in numeric columns that cannot be parsed as numbers.

    Loads silently convert these values to null. The result shows how many rows each value affects
    and where it first occurs.
    """
    is_unparseable = ~F.when(
        F.col("column_name") == "avg_rating",
        F.col("raw_value").rlike(cells.DECIMAL_PATTERN),
    ).otherwise(F.col("raw_value").rlike(cells.INTEGER_PATTERN))
    return (
        read_feed(spark, data_dir)
        .unpivot("line_no", list(COLUMN_PARSERS), "column_name", "raw_value")
        .filter(cells.all_present("raw_value") & is_unparseable)
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("feed_rows"), F.min("line_no").alias("first_line_no"))
    )


def character_list_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the `characters` values that the lenient parser and the loader split differently.

    `feed_arrays` splits on every comma (`stripped`), while loads split only between quoted names
    (`sliced`). The results differ for names with commas or quotes, and for non-list values.
    """
    return (
        read_feed(spark, data_dir)
        .filter(cells.all_present("characters"))
        .groupBy("characters")
        .agg(
            cells.characters_stripped("characters").alias("stripped"),
            cells.characters_sliced("characters").alias("sliced"),
            F.count("*").alias("feed_rows"),
        )
        .filter("stripped <> sliced")
    )
