"""Cross-row audits of the feed: duplicates, conflicting values and missing rows.

Distinct counts use two-stage aggregation: group by key and value, then count per key. This
distributes hot or high-cardinality keys across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.feed import COLUMN_PARSERS
from creditroll.functions import cells
from creditroll.functions.hashing import fingerprint_sql
from creditroll.operators.keyed import create_keys_df, union_all
from creditroll.plans.catalog import normalise
from creditroll.runtime.session import create_isolated_session
from creditroll.runtime.sizing import configure_task_size
from creditroll.schema import FEED_COLUMNS
from creditroll.sources.tables import read_feed

# Compare full rows by credit key and fingerprint to avoid shuffling their text.
_ROW_FINGERPRINT = fingerprint_sql(
    f"coalesce({cells.text_sql(column)}, '')" for column in FEED_COLUMNS
)

UNIQUE_KEYS = {
    "contents": ("tconst",),
    "persons": ("nconst",),
    "person_content": ("tconst", "nconst"),
    "titles": normalise.TITLE_KEY,
    "whole_row": ("tconst", "nconst", *_ROW_FINGERPRINT),
}


def audit_unique(
    spark: SparkSession, data_dir: str, task_bytes: int = 8 << 20
) -> DataFrame:
    """Count duplicates among valid feed rows, by each catalogue unique key and by full row.

    Each key is a grouping set, so one scan covers them all. The aggregation state is tens of times
    larger than the compressed feed, so one task is used per `task_bytes` of input files.
    """
    valid_df = normalise.read_valid_feed(create_isolated_session(spark), data_dir)
    configure_task_size(valid_df, task_bytes)
    key_exprs = dict.fromkeys(expr for key in UNIQUE_KEYS.values() for expr in key)
    alias_by_expr = {expr: f"part_{index}" for index, expr in enumerate(key_exprs)}
    grouping_sets = {
        name: [alias_by_expr[expr] for expr in key] for name, key in UNIQUE_KEYS.items()
    }
    columns = list(alias_by_expr.values())

    grouping_flags = F.array(*(F.grouping(column) == 1 for column in columns))
    key_name_exprs = (
        F.when(grouping_flags == F.lit([column not in key for column in columns]), name)
        for name, key in grouping_sets.items()
    )
    counts_df = (
        valid_df.select(
            *(F.expr(expr).alias(column) for expr, column in alias_by_expr.items())
        )
        .groupingSets(list(grouping_sets.values()), *columns)
        .agg(
            F.coalesce(*key_name_exprs).alias("key_name"), F.count("*").alias("copies")
        )
    )
    return (
        counts_df.unionByName(
            create_keys_df(spark, "key_name", UNIQUE_KEYS), allowMissingColumns=True
        )
        .groupBy("key_name")
        .agg(
            F.count("copies").alias("distinct_keys"),
            F.count_if(F.col("copies") > 1).alias("repeated_keys"),
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
            F.max("copies").alias("max_rows"),
        )
        .fillna(0)
    )


def audit_conflicting_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles and people with conflicting values, where the loaded value depends on row order.

    Returns one row per key and column with multiple distinct values. Missing values are ignored,
    and `90` equals `90.0`.
    """
    feed_df = read_feed(spark, data_dir).filter(cells.is_title_key())
    persons_df = feed_df.filter(cells.all_present("nconst"))
    raw_values_df = union_all(
        [
            _unpivot_non_missing_values(
                feed_df, "title", "tconst", [*normalise.CONTENT_COLUMNS, "genres"]
            ),
            _unpivot_non_missing_values(
                persons_df, "person", "nconst", normalise.PERSON_COLUMNS
            ),
        ]
    )
    # Ignore a trailing `.0` when comparing numbers, but report them in their original format.
    has_decimal_suffix = F.col("column_name").isin(*COLUMN_PARSERS) & F.col(
        "cell"
    ).endswith(".0")
    normalised_value = F.expr(
        "if(is_padded, left(cell, length(cell) - 2), cell) AS value"
    )
    group_cols = ["entity", "natural_key", "column_name"]
    return (
        raw_values_df.withColumn("is_padded", has_decimal_suffix)
        .groupBy(*group_cols, normalised_value)
        .agg(
            F.expr("min(first_line_no) AS first_line_no"),
            F.expr("max(last_line_no) AS last_line_no"),
            F.expr("if(min_by(is_padded, first_line_no), '.0', '') AS first_ending"),
            F.expr("if(max_by(is_padded, last_line_no), '.0', '') AS last_ending"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS distinct_values"),
            F.expr("min_by(value || first_ending, first_line_no) AS first_cell"),
            F.expr("max_by(value || last_ending, last_line_no) AS last_cell"),
        )
        .filter("distinct_values > 1")
    )


def audit_lost_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the roles dropped when the catalogue deduplicates credits by person and title.

    The role from the last feed row is kept, so a director who also acted can drop out of the
    director ranking.
    """
    return (
        normalise.read_valid_feed(spark, data_dir)
        .groupBy("tconst", "nconst", "category")
        .agg(F.max("line_no").alias("line_no"))
        .groupBy("tconst", "nconst")
        .agg(
            F.max_by("category", "line_no").alias("kept_role"),
            F.collect_list("category").alias("roles"),
        )
        .filter("size(roles) > 1")
        .withColumn("lost_roles", F.expr("sort_array(array_remove(roles, kept_role))"))
        .drop("roles")
    )


def audit_incomplete_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with rows missing from the cross product of their alternative titles and credits.

    Both are identified by their ordinals, so a title with 3 alternative titles and 4 credits should
    have 12 distinct pairs. Only titles with missing pairs are returned.
    """
    pairs_df = (
        read_feed(spark, data_dir)
        .filter(cells.is_title_key())
        .select(
            "tconst",
            cells.whole_number("ordering_x").alias("title_no"),
            cells.whole_number("ordering_y").alias("credit_no"),
        )
        .dropna()
        .distinct()
    )
    return (
        pairs_df.groupingSets(
            [["tconst", "title_no"], ["tconst", "credit_no"]], *pairs_df.columns
        )
        .agg(F.count("*").alias("pairs"))
        .groupBy("tconst")
        .agg(
            F.count("title_no").alias("alternative_titles"),
            F.count("credit_no").alias("credits"),
            F.expr("sum(pairs) FILTER (WHERE title_no IS NOT NULL)").alias(
                "found_pairs"
            ),
        )
        .withColumn(
            "missing_pairs", F.expr("alternative_titles * credits - found_pairs")
        )
        .filter("missing_pairs > 0")
    )


def _unpivot_non_missing_values(
    df: DataFrame, entity: str, key: str, columns: Sequence[str]
) -> DataFrame:
    """Unpivot non-missing values to long format. Deduplicating first leaves about one row per key."""
    line_no_cols = ["first_line_no", "last_line_no"]
    return (
        df.groupBy(key, *columns)
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .unpivot([key, *line_no_cols], list(columns), "column_name", "cell")
        .filter(cells.all_present("cell"))
        .selectExpr(
            f"'{entity}' AS entity",
            f"{key} AS natural_key",
            "column_name",
            "cell",
            *line_no_cols,
        )
    )
