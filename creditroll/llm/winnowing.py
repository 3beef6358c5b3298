"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003) in pure Spark SQL.

Each n-gram of `gram` words is hashed, and the minimum of every `window` consecutive hashes is kept
with its position. Texts with `gram + window - 1` consecutive words in common are guaranteed to
share a fingerprint hash; texts with no common n-gram share none. Case, punctuation and whitespace
are ignored. All functions work row by row, so duplicate rows and extra columns do not affect them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.llm.expressions import let, normalised_words
from creditroll.llm.tables import read_documents, text_or_empty

NGRAM_SIZE = 5
WINDOW_SIZE = 4

# Karp-Rabin polynomial hash parameters. Each step stays below 2**63 to avoid overflow.
HASH_BASE = 251
HASH_MODULUS = 2**55 - 55


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint as `marks`, for indexing or comparison; see `winnow`."""
    return read_documents(spark, data_dir).select(
        "doc_id", winnow("text").alias("marks")
    )


def winnow(
    text: Column | str, gram: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Compute a text's fingerprint: an array of structs of `hash` and 0-based word `position`.

    Ties for the minimum hash in a window go to the rightmost. A text shorter than an n-gram or a
    window is treated as a single one, so only null or wordless texts have an empty fingerprint.
    """

    def build_fingerprint(hashes: Column) -> Column:
        windows = F.transform(
            _window_starts(hashes, window),
            lambda _, start: F.slice(hashes, start + 1, window),
        )
        min_positions = F.transform(
            windows, lambda values, start: start + _rightmost_argmin(values)
        )
        return F.transform(
            F.array_distinct(min_positions),
            lambda pos: F.struct(hashes[pos].alias("hash"), pos.alias("position")),
        )

    return let(hash_ngrams(text, gram), build_fingerprint)


def hash_ngrams(text: Column | str, gram: int = NGRAM_SIZE) -> Column:
    """Compute the Karp-Rabin hash of each word n-gram.

    Spark SQL cannot carry rolling state along an array in linear time, so each hash is computed
    independently using Horner's rule.
    """

    def compute_ngram_hashes(word_hashes: Column) -> Column:
        def polynomial_hash(acc: Column, start: Column) -> Column:
            for offset in range(1, gram):
                word_hash = F.coalesce(F.get(word_hashes, start + offset), F.lit(0))
                acc = (acc * HASH_BASE + word_hash) % HASH_MODULUS
            return acc

        return F.transform(_window_starts(word_hashes, gram), polynomial_hash)

    words = normalised_words(text_or_empty(text))
    return let(
        F.transform(words, lambda word: F.pmod(F.xxhash64(word), HASH_MODULUS)),
        compute_ngram_hashes,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def find_matching_positions(left: Column, right: Column) -> Column:
    """Return the `left` and `right` position of each hash that two fingerprints share.

    For a repeated hash, use its last position on the left and its first on the right.
    """

    def tag_with_side(fingerprint: Column, side: int) -> Column:
        return F.transform(
            fingerprint,
            lambda entry: F.struct(
                entry.hash.alias("hash"),
                F.lit(side).alias("side"),
                entry.position.alias("position"),
            ),
        )

    def extract_matches(entries: Column) -> Column:
        def match_with_next(entry: Column, index: Column) -> Column:
            next_entry = F.get(entries, index + 1)
            match = F.struct(
                entry.position.alias("left"), next_entry.position.alias("right")
            )
            return F.when(
                (entry.hash == next_entry.hash) & (entry.side < next_entry.side), match
            )

        return F.sort_array(F.array_compact(F.transform(entries, match_with_next)))

    return let(
        F.sort_array(F.concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        extract_matches,
    )


def _window_starts(values: Column, length: int) -> Column:
    """Return the first element of each sliding window. A shorter array counts as one window."""
    return F.slice(values, 1, F.greatest(F.size(values) - length + 1, F.lit(1)))


def _rightmost_argmin(values: Column) -> Column:
    return (
        F.size(values) - F.array_position(F.reverse(values), F.array_min(values))
    ).cast("int")
