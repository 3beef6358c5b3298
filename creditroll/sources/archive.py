"""Restore archived deliveries to a landing directory for reprocessing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditroll.runtime import files
from creditroll.runtime.scratch import scratch_folder
from creditroll.runtime.sizing import get_task_count
from creditroll.sources.tables import read_line_archive


def write_csv_files(lines: DataFrame, folder: str) -> None:
    """Write archived lines, unchanged and in order, as text partitioned by `file_name`.

    Range partitioning by file and line spreads a large file across many write tasks.
    """
    (
        lines.repartitionByRange(get_task_count(lines), "file_name", "line_id")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )


def restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the line archive as CSV files in a scratch directory and return its path."""
    with scratch_folder(spark) as scratch_dir:
        write_csv_files(read_line_archive(spark, data_dir), scratch_dir.path)
    return scratch_dir.path


def land_atomically(
    spark: SparkSession, landing_dir: str, write_fn: Callable[[str], None]
) -> None:
    """Run `write_fn` on a hidden directory, then rename it, so streams never see partial output."""
    staging_dir = files.UniquePath(spark, landing_dir, "_lot")
    write_fn(staging_dir.path)
    staging_dir.reveal_as(f"{landing_dir}/{staging_dir.name.removeprefix('_')}")
