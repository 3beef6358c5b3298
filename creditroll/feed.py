"""Shared cleaning, type casting and validation rules for raw feed rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditroll.functions import cells
from creditroll.schema import FEED_COLUMNS

# Required in addition to the title key. The first missing column determines the reject reason.
REQUIRED_COLUMNS = (
    "title_type",
    "primary_title",
    "title",
    "nconst",
    "primary_name",
    "category",
)

# Parsers for columns with a non-string target type.
COLUMN_PARSERS = {
    "ordering_x": cells.whole_number,
    "is_original_title": cells.flag,
    "runtime_minutes": cells.whole_number,
    "avg_rating": cells.decimal_number,
    "num_votes": partial(cells.whole_number, kind="bigint"),
    "ordering_y": cells.whole_number,
    "birth_year": cells.whole_number,
    "death_year": cells.whole_number,
}

# Orders a title's updates from oldest to newest by event time, regardless of arrival order.
RECENCY_ORDER_SQL = "struct(changed_at, update_id)"


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace missing values with null in any string feed columns present in `df`."""
    return df.withColumns(
        {column: cells.text(column) for column in _get_string_columns(df)}
    )


def cast_feed_columns(df: DataFrame) -> DataFrame:
    """Like `normalize_nulls`, but also cast numbers and flags. Invalid numbers become null."""
    return df.withColumns(
        {
            column: COLUMN_PARSERS.get(column, cells.text)(column)
            for column in _get_string_columns(df)
        }
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return rows with a valid title key and all required values, unchanged."""
    return df.filter(cells.is_title_key() & cells.all_present(*REQUIRED_COLUMNS))


def title_key_error() -> Column:
    """Return the validation error for `tconst`, or null if it is a valid title key."""
    return F.when(cells.is_missing("tconst"), "missing_tconst").when(
        ~cells.is_title_key(), "bad_tconst"
    )


def reject_reason() -> Column:
    """Return a row's first validation error, or null if the row is valid."""
    reason = title_key_error()
    for column in REQUIRED_COLUMNS:
        reason = reason.when(cells.is_missing(column), f"missing_{column}")
    return reason


def filter_rejected_rows(df: DataFrame) -> DataFrame:
    """Return rows excluded by `filter_valid_rows`, unchanged except for an added `reason`."""
    return df.withColumn("reason", reject_reason()).filter("reason IS NOT NULL")


def parse_title_updates(
    updates: DataFrame,
    required_columns: Sequence[str],
    optional_columns: Sequence[str] = (),
) -> DataFrame:
    """Return typed updates with a valid title key, a `changed_at` and parseable required values."""
    changes = updates.filter(cells.is_title_key()).filter("changed_at IS NOT NULL")
    changes = cast_feed_columns(
        changes.select(
            "tconst", "changed_at", "update_id", *required_columns, *optional_columns
        )
    )
    return changes.dropna(subset=list(required_columns))


def _get_string_columns(df: DataFrame) -> list[str]:
    return [
        column
        for column, dtype in df.dtypes
        if column in FEED_COLUMNS and dtype == "string"
    ]
