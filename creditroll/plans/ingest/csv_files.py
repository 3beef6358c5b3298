"""Validate and read directories of raw CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll import feed
from creditroll.functions.csv_lines import is_valid_record
from creditroll.operators.joins import lookup_join
from creditroll.runtime.scratch import scratch_scope, materialise_for_size_stats
from creditroll.schema import FEED_HEADER
from creditroll.sources import csv_feed
from creditroll.sources.archive import restore_csv_files
from creditroll.sources.tables import FEED_TABLE
from creditroll.sources.targets import open_parquet_target

MALFORMED_TABLE = "malformed_lines"


def scan_by_position(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read typed records, mapping columns by position and quarantining malformed lines."""
    parsed = csv_feed.parse_by_position(csv_feed.read_text(spark.read, csv_dir))
    open_parquet_target(spark, output_dir).overwrite(MALFORMED_TABLE, parsed.malformed)
    return feed.cast_feed_columns(parsed.records.drop("line_no"))


def scan_by_header(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read records as strings, mapping columns by file header and quarantining malformed lines."""
    parsed = csv_feed.parse_by_header(csv_feed.read_text(spark.read, csv_dir))
    open_parquet_target(spark, output_dir).overwrite(MALFORMED_TABLE, parsed.malformed)
    return feed.normalize_nulls(parsed.records.drop("line_no"))


def import_csv_folder(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Import CSV files as the feed table of a data directory, for use by any feed job."""
    output = open_parquet_target(spark, output_dir)
    with scratch_scope():
        parsed = csv_feed.parse_by_header(csv_feed.read_text(spark.read, csv_dir))
        output.overwrite(MALFORMED_TABLE, parsed.malformed)
        return output.overwrite(FEED_TABLE, parsed.records)


def check_csv_folder(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each file's header, count its lines by kind and quarantine malformed lines."""
    lines = csv_feed.number_lines(csv_feed.read_text(spark.read, csv_dir))
    open_parquet_target(spark, output_dir).overwrite(
        MALFORMED_TABLE, csv_feed.select_malformed_lines(lines)
    )
    return (
        lookup_join(
            lines,
            materialise_for_size_stats(_validate_headers(lines)),
            "header_line_no",
        )
        .groupBy("file_name", "header_line_no", "header_status")
        .agg(
            F.expr("count_if(kind = 'record') AS records"),
            F.expr("count_if(kind = 'blank') AS blank_lines"),
            F.expr("count_if(kind = 'malformed') AS malformed_lines"),
            F.expr("count_if(kind = 'record' AND line = header) AS repeated_headers"),
        )
        .drop("header_line_no")
    )


def csv_scan_by_position(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the archived CSV files into typed rows, mapping columns by position.

    Headers are skipped without validation, so use this when the column order is known to be
    correct. Records are not filtered by title key.
    """
    return scan_by_position(spark, restore_csv_files(spark, data_dir), output_dir)


def csv_scan_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the archived CSV files, mapping columns by each file's own header.

    Use this when the column order varies. Values remain strings, and a column missing from a
    header is null for that file.
    """
    return scan_by_header(spark, restore_csv_files(spark, data_dir), output_dir)


def csv_file_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the header and line structure of each archived CSV file.

    Run this before a load. A header is `expected`, `reordered` (safe to read only by header) or
    `different`. A non-zero `repeated_headers` indicates concatenated files.
    """
    return check_csv_folder(spark, restore_csv_files(spark, data_dir), output_dir)


def _validate_headers(lines: DataFrame) -> DataFrame:
    expected = F.lit(list(FEED_HEADER.values()))
    status = (
        F.when(~is_valid_record("line", len(FEED_HEADER)), "different")
        .when(F.col("fields") == expected, "expected")
        .when(F.sort_array("fields") == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    return csv_feed.with_fields(lines.filter("kind = 'header'")).select(
        "header_line_no", F.col("line").alias("header"), status.alias("header_status")
    )
