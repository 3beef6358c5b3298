"""Row-level preparation of the feed, and sampling for trial loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll import feed
from creditroll.functions import cells
from creditroll.operators.chunks import take_first_rows
from creditroll.runtime.session import run_concurrently
from creditroll.sources.tables import read_feed
from creditroll.sources.targets import open_parquet_target

LIST_PARSERS = {
    "types": cells.tokens,
    "attributes": cells.tokens,
    "genres": cells.tokens,
    "directors": cells.tokens,
    "writers": cells.tokens,
    "characters": cells.characters_stripped,
    "primary_professions": cells.tokens,
    "known_for_titles": cells.tokens,
}

_SAMPLE_RESOLUTION = 1_000_000


def feed_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the rows that have a title key, normalising nulls and casting numeric columns.

    The staging table is for ad hoc analysis: duplicates are kept, lists are not split, and
    unparseable numbers become null.
    """
    staged = feed.cast_feed_columns(
        read_feed(spark, data_dir).filter(cells.is_title_key())
    )
    return open_parquet_target(spark, output_dir).overwrite("staged_feed", staged)


def feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into accepted and rejected rows, and return the rejects with their reasons.

    This previews what a load would reject. Rejected rows are written with all their raw values, so
    they can be fixed and resubmitted.
    """
    feed_df = read_feed(spark, data_dir)
    output = open_parquet_target(spark, output_dir)
    rejects, _ = run_concurrently(
        spark,
        lambda: output.overwrite("rejected_rows", feed.filter_rejected_rows(feed_df)),
        lambda: output.overwrite("accepted_rows", feed.filter_valid_rows(feed_df)),
    )
    return feed.normalize_nulls(rejects.select("line_no", "reason", "tconst", "nconst"))


def feed_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the eight list columns of every feed row into arrays.

    A missing value yields a null array. Order, duplicates and empty elements are preserved.
    `characters` is parsed leniently, so a name containing a comma is split.
    """
    arrays = (parser(column).alias(column) for column, parser in LIST_PARSERS.items())
    return read_feed(spark, data_dir).select("line_no", *arrays)


def feed_prefix(spark: SparkSession, data_dir: str, limit: int = 100_000) -> DataFrame:
    """Return the first `limit` rows of the feed, unchanged, for a trial load."""
    return take_first_rows(read_feed(spark, data_dir), "line_no", limit)


def sample_whole_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
) -> DataFrame:
    """Write a deterministic sample of the feed's titles with all their rows.

    Sampling by a hash of `tconst` avoids a shuffle and keeps a title sampled as the feed grows.
    """
    hash_bucket = F.pmod(F.xxhash64("tconst"), F.lit(_SAMPLE_RESOLUTION))
    is_sampled = cells.is_title_key() & (hash_bucket < fraction * _SAMPLE_RESOLUTION)
    sample = read_feed(spark, data_dir).filter(is_sampled)
    written = open_parquet_target(spark, output_dir).overwrite("sampled_feed", sample)
    return written.select("line_no", "tconst", "title", "nconst")
