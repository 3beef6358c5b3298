"""Build validity periods (SCD Type 2) from timestamped observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditroll.operators.ordering import with_range_partition


def build_validity_periods(
    observations: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse a key's consecutive equal values into a `version` with `valid_from` and `valid_to`.

    Observations must be unique by key and time and contain no nulls. A key's timeline may be too
    large for one task, so runs are found per range partition and then merged across boundaries.
    """
    timeline = observations.select(key_col, time_col, value_col).toDF(
        "key", "start", "value"
    )
    runs = _find_run_starts_per_partition(
        with_range_partition(timeline, ["key", "start"])
    )
    return (
        runs.join(_borders(runs), ["key", "slice"])
        .filter("run > 1 OR NOT continues")
        .select(
            F.col("key").alias(key_col),
            (F.col("run") + F.col("shift")).cast("int").alias("version"),
            F.col("value").alias(value_col),
            F.col("start").alias("valid_from"),
            F.coalesce("next_start", "handover").alias("valid_to"),
        )
    )


def _find_run_starts_per_partition(timeline: DataFrame) -> DataFrame:
    """Return each run's first observation, with its per-partition `run` number and `next_start`."""
    time_window = Window.partitionBy("key", "slice").orderBy("start")
    return (
        timeline.withColumn(
            "repeats", F.lag("value").over(time_window).eqNullSafe(F.col("value"))
        )
        .filter("NOT repeats")
        .withColumns(
            {
                "run": F.row_number().over(time_window),
                "next_start": F.lead("start").over(time_window),
            }
        )
    )


def _borders(runs: DataFrame) -> DataFrame:
    """Compute the metadata needed to merge runs across boundaries, per key and partition.

    `continues` is true if the first run began in an earlier partition, `shift` is the offset from
    run number to version, and `handover` is the time at which a later partition ends the last run.
    """
    asc_window = Window.partitionBy("key").orderBy("slice")
    running_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    desc_window = Window.partitionBy("key").orderBy(F.desc("slice"))
    later_partitions_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_versions = F.expr("sum(runs - int(continues))").over(running_window)
    return (
        runs.groupBy("key", "slice")
        .agg(
            F.count("*").alias("runs"),
            F.min_by("value", "start").alias("opening"),
            F.max_by("value", "start").alias("closing"),
            F.min("start").alias("first_start"),
            F.min("next_start").alias("second_start"),
        )
        .withColumn(
            "continues", F.lag("closing").over(asc_window).eqNullSafe(F.col("opening"))
        )
        .select(
            "key",
            "slice",
            "continues",
            (cumulative_versions - F.col("runs")).alias("shift"),
            F.expr("min(if(continues, second_start, first_start))")
            .over(later_partitions_window)
            .alias("handover"),
        )
    )
