r"""Expressions for parsing the feed's raw string values.

A value is missing if it is null, empty or exactly `\N`. Whitespace is never trimmed. All functions
take column names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = r"\N"
INTEGER_PATTERN = r"\A[0-9]{1,9}(?:\.0)?\z"
DECIMAL_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]+)?\z"


def is_missing(cell: str) -> Column:
    return F.expr(f"{cell} IS NULL OR NOT ({_is_present_sql(cell)})")


def all_present(*columns: str) -> Column:
    """Check that every given column has a value. Supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(map(_is_present_sql, columns)))


def text(cell: str) -> Column:
    """Return the value unchanged, or null if it is missing."""
    return F.expr(text_sql(cell))


def text_sql(cell: str) -> str:
    """Return the `text` expression as a SQL string."""
    return f"CASE WHEN {_is_present_sql(cell)} THEN {cell} END"


def whole_number(cell: str, kind: str = "int") -> Column:
    """Parse up to nine digits with an optional `.0` as type `kind`; otherwise return null."""
    digits_sql = f"substring_index({cell}, '.', 1)"
    return F.expr(
        f"CASE WHEN {cell} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({digits_sql} AS {kind}) END"
    )


def decimal_number(cell: str) -> Column:
    """Parse up to nine digits with an optional fraction as a double; otherwise return null."""
    return F.expr(
        f"CASE WHEN {cell} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({cell} AS double) END"
    )


def flag(cell: str) -> Column:
    """Return true if the value parses as the integer 1, and false otherwise, even if missing."""
    return whole_number(cell).eqNullSafe(1)


def tokens(cell: str) -> Column:
    """Split on commas, keeping empty tokens. Return null if the value is missing."""
    return F.split(text(cell), ",")


def characters_stripped(cell: str) -> Column:
    """Parse `["A","B"]` leniently by removing brackets and quotes and splitting on every comma."""
    return F.split(F.translate(text(cell), '[]"', ""), ",")


def characters_sliced(cell: str) -> Column:
    """Unwrap `["A","B"]` and split on `","`, preserving commas and quotes within names."""
    return F.split(F.substring(text(cell), 3, F.length(cell) - 4), '","')


def is_title_key(cell: str = "tconst") -> Column:
    """Check whether the value starts with lowercase `tt`. Return null for null input."""
    return F.expr(f"startswith({cell}, 'tt')")


def _is_present_sql(cell: str) -> str:
    return f"{cell} <> '' AND {cell} <> r'{NULL_TOKEN}'"
