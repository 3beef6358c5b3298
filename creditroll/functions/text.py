"""Expressions for tokenising and normalising names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accented lowercase Latin, Greek or Cyrillic letter to its base letter.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0x2000))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def lower_case(value: Column | str) -> Column:
    """Convert to lowercase using Unicode root locale rules, regardless of the executor locale."""
    return F.collate(F.lower(F.collate(value, "UNICODE")), "UTF8_BINARY").cast("string")


def words(value: Column | str) -> Column:
    """Tokenise text into maximal runs of Unicode letters and numbers."""
    return F.regexp_extract_all(value, F.lit(r"[\p{L}\p{N}]+"), 0)


def name_key(value: Column | str) -> Column:
    """Normalise a name by lowercasing it, trimming spaces and collapsing repeated spaces."""
    return F.regexp_replace(F.trim(lower_case(value)), " +", " ")


def folded_name(value: Column | str) -> Column:
    """Return the `name_key` with both precomposed and combining accents removed."""
    unaccented = F.translate(
        name_key(value), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(unaccented, r"[\u0300-\u036f]", "")


def trigrams(value: Column | str) -> Column:
    """Return distinct character trigrams, or an empty array for fewer than three code points."""
    return F.array_distinct(F.regexp_extract_all(value, F.lit("(?s)(?=(...))."), 1))
