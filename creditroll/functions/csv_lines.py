"""Parse single-line RFC 4180 CSV records. Quoted fields may contain commas and doubled quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default escape character is a backslash, which misaligns columns on doubled quotes.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Possessive quantifiers prevent backtracking, keeping matching linear in the line length.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def is_valid_record(line_col: str, num_fields: int) -> Column:
    """Check whether the line consists of exactly `num_fields` well-formed fields.

    Spark's CSV parser is too lenient for this check: it accepts an unclosed final quote.
    """
    return F.col(line_col).rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )


def parse_record(line_col: str, schema: str) -> Column:
    """Parse the line into a struct, mapping fields by position. Missing fields are null."""
    return F.from_csv(line_col, schema, CSV_OPTIONS)
