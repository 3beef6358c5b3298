"""Column expressions shared by the native Spark operators (no Python UDFs)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u3040-\u9fff"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"
# Java regex matches listed Latin-1 characters by table lookup, which is faster than a category test.
_LATIN1_PUNCTUATION = "".join(
    rf"\x{code:02x}"
    for code in range(256)
    if not chr(code).isalnum() and chr(code) != " "
)


def normalise_text(text: Column) -> Column:
    """Lowercase the text and keep only its words and numbers, delimited by spaces.

    For Latin-1 text, match the punctuation instead of the words, since it is much rarer.
    """
    latin1_result = F.regexp_replace(
        F.lower(text), f"[{_LATIN1_PUNCTUATION}][ {_LATIN1_PUNCTUATION}]*", " "
    )
    unicode_result = F.concat_ws(
        " ", F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    )
    has_non_latin1 = (F.octet_length(text) > F.length(text)) & ~text.rlike(
        r"\A[\x00-\xff]*\z"
    )
    return F.when(has_non_latin1, unicode_result).otherwise(latin1_result)


def normalised_words(text: Column) -> Column:
    """Split text into lowercase words and numbers, dropping punctuation and whitespace."""
    return F.array_remove(F.split(normalise_text(text), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Spark would otherwise recompute it per use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. `combine` must have 0 as its identity.

    The stride doubles with each pass, so this takes O(n log n) steps where a fold would take O(n^2).
    """

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), pass_index)
        return F.transform(
            acc, lambda x, i: combine(F.coalesce(F.get(acc, i - stride), F.lit(0)), x)
        )

    def scan(array: Column) -> Column:
        last_pass = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_pass), array, apply_pass)

    return let(values, scan)
