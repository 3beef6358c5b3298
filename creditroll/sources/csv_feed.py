"""Read a directory of CSV files.

A file may also arrive as a `file_name=NAME` directory of part files. The parts are read in numeric
order, and only the first one contains the header.

Spark's CSV source does not provide what the loads need: line order, per-file headers and strict
validation of each line. Files are therefore scanned once as text, split into blocks like any other
input, and parsed with `from_csv`. Per-block offsets then convert each line's position within its
task to a line number, so no file ever has to be sorted or read by a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from creditroll.functions.csv_lines import is_valid_record, parse_record
from creditroll.operators.joins import lookup_join
from creditroll.operators.ordering import with_running_total
from creditroll.runtime.scratch import (
    materialise,
    materialise_with_metrics,
    materialise_for_size_stats,
)
from creditroll.schema import RAW_COLUMNS_SCHEMA, FEED_COLUMNS, FEED_HEADER

_PART_PATH_PATTERN = r"\A(.*/file_name=([^/]+))/[^/]+\z"


@dataclass(frozen=True)
class CsvFeed:
    """Parsed CSV lines with `file_name` and a global `line_no` across all files in name order.

    `records` holds the raw feed columns, and `malformed` holds the original `line`.
    """

    records: DataFrame
    malformed: DataFrame


def read_text(reader: DataFrameReader | DataStreamReader, csv_dir: str) -> DataFrame:
    """Recursively read and classify each LF- or CRLF-terminated `line`, as a batch or a stream.

    `kind` is `blank`, `record` or `malformed`. `path` and `block` identify the source file block.
    """
    strip_cr_sql = "if(endswith(value, chr(13)), left(value, length(value) - 1), value)"
    line_kind = (
        F.when(F.col("line") == "", "blank")
        .when(is_valid_record("line", len(FEED_COLUMNS)), "record")
        .otherwise("malformed")
    )
    return (
        reader.text(str(csv_dir), lineSep="\n", recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            f"{strip_cr_sql} AS line",
        )
        .withColumn("kind", line_kind)
    )


def list_file_names(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Return each distinct `file_name` under a directory without opening any files."""
    files_df = spark.read.load(
        str(csv_dir), format="binaryFile", recursiveFileLookup=True
    )
    paths_df = files_df.selectExpr("_metadata.file_path AS path")
    return _with_file_metadata(paths_df).select("file_name").distinct()


def with_feed_columns(
    lines_df: DataFrame, columns: Sequence[str] = FEED_COLUMNS
) -> DataFrame:
    """Add the given feed columns, parsed from `line` by their position in the declared schema."""
    parsed_df = lines_df.withColumn("cells", parse_record("line", RAW_COLUMNS_SCHEMA))
    return parsed_df.selectExpr(
        *lines_df.columns, *(f"cells.{column}" for column in columns)
    )


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add a `fields` array containing the values parsed from `line`."""
    fields = F.expr(f"array({', '.join(f'cells.{column}' for column in FEED_COLUMNS)})")
    parsed_df = lines_df.withColumn("cells", parse_record("line", RAW_COLUMNS_SCHEMA))
    return parsed_df.withColumn("fields", fields).drop("cells")


def number_lines(text_df: DataFrame) -> DataFrame:
    """Add `file_name`, `line_no` and `header_line_no`, and mark each file's first line as `header`.

    `text_df` must contain every row from `read_text`, though columns may be added or dropped. It is
    materialised as is, so callers should drop unused columns first.
    """
    lines_df = materialise(
        text_df.withColumn("position", F.monotonically_increasing_id())
    )
    is_header = F.col("line_no") == F.col("header_line_no")
    return (
        lookup_join(
            lines_df, materialise(_compute_block_offsets(lines_df)), ["path", "block"]
        )
        .withColumn("line_no", F.col("position") + F.col("shift"))
        .withColumn("kind", F.when(is_header, "header").otherwise(F.col("kind")))
        .drop("path", "block", "position", "shift")
    )


def select_malformed_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter("kind = 'malformed'").select("file_name", "line_no", "line")


def parse_by_position(
    text_df: DataFrame, columns: Sequence[str] = FEED_COLUMNS
) -> CsvFeed:
    """Parse fields in schema order and select `columns`. Headers are skipped without validation."""
    lines_df = _parse_lines(text_df, columns)
    records_df = lines_df.filter("kind = 'record'").select(
        "file_name", "line_no", *columns
    )
    return CsvFeed(records_df, select_malformed_lines(lines_df))


def parse_by_header(text_df: DataFrame) -> CsvFeed:
    """Map fields to columns by header name. Columns missing from a file's header are null.

    Lines are parsed by position and materialised once. Each column then reads only the positions
    where it appears in at least one header, so scanning a few columns stays cheap.
    """
    lines_df = _parse_lines(text_df, FEED_COLUMNS)
    position_exprs = (
        f"int(array_position(fields, '{header_name}')) AS {column}_place"
        for column, header_name in FEED_HEADER.items()
    )
    headers_df = lines_df.filter("kind = 'header'").withColumn(
        "fields", F.array(*FEED_COLUMNS)
    )
    layouts_df, position_bitmasks = materialise_with_metrics(
        headers_df.selectExpr("header_line_no", *position_exprs).hint("rebalance"),
        **{column: f"bit_or(shiftleft(1L, {column}_place))" for column in FEED_COLUMNS},
    )

    def build_column_sql(column: str) -> str:
        when_clauses = " ".join(
            f"WHEN {position} THEN {field}"
            for position, field in enumerate(FEED_COLUMNS, start=1)
            if (position_bitmasks[column] or 0) >> position & 1
        )
        value_sql = (
            f"CASE {column}_place {when_clauses} END"
            if when_clauses
            else "string(NULL)"
        )
        return f"{value_sql} AS {column}"

    records_df = lookup_join(
        lines_df.filter("kind = 'record'"), layouts_df, "header_line_no"
    )
    records_df = records_df.selectExpr(
        "file_name", "line_no", *map(build_column_sql, FEED_COLUMNS)
    )
    return CsvFeed(records_df, select_malformed_lines(lines_df))


def _parse_lines(text_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse `columns` by position and number the lines. `line` is null unless it is malformed."""
    malformed_line = F.when(F.col("kind") == "malformed", F.col("line"))
    return number_lines(
        with_feed_columns(text_df, columns).withColumn("line", malformed_line)
    )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Return each block's file metadata and the offset (`shift`) from position to line number."""
    blocks_df = materialise_for_size_stats(
        lines_df.groupBy("path", "block").agg(
            F.min("position").alias("first_position"), F.count("*").alias("lines")
        )
    )
    # Part numbers can exceed their zero-padded width, so sort by path length before path.
    sort_keys = ["file_name", "file_path", F.length("path"), "path", "block"]
    blocks_df = with_running_total(
        _with_file_metadata(blocks_df), "upto", "lines", sort_keys
    )
    first_line_no = F.col("upto") - F.col("lines") + 1
    return blocks_df.select(
        "path",
        "block",
        "file_name",
        F.min(first_line_no)
        .over(Window.partitionBy("file_path"))
        .alias("header_line_no"),
        (first_line_no - F.col("first_position")).alias("shift"),
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Add `file_path` and `file_name`, taken from the partition directory for part files.

    Paths are percent-encoded, and Spark encodes the partition value a second time.
    """

    def percent_decode(value: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value
        )

    partition_path = F.regexp_extract("path", _PART_PATH_PATTERN, 1)
    partition_value = F.regexp_extract("path", _PART_PATH_PATTERN, 2)
    is_standalone_file = partition_path == ""
    file_name = (
        F.when(is_standalone_file, percent_decode(F.substring_index("path", "/", -1)))
        .when(partition_value == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(percent_decode(percent_decode(partition_value)))
    )
    file_path = F.when(is_standalone_file, F.col("path")).otherwise(partition_path)
    return df.withColumns({"file_path": file_path, "file_name": file_name})
