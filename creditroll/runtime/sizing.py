"""Size checks for choosing execution plans. They affect performance, never results.

Every optimisation that is only safe on small data is bounded by Spark's
`spark.sql.autoBroadcastJoinThreshold`. Setting it to -1 disables them all, so even tiny inputs
use the large-scale plans.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession


@dataclass(frozen=True)
class RowThreshold:
    """A configurable row count above which a group is processed with a large-group strategy."""

    setting: str
    default: int

    def for_session_of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Join keys with more rows than this are salted.
HOT_KEY_ROWS = RowThreshold("spark.creditroll.hotKeyRows", 50_000)
# Salting threshold for joins with high fan-out.
HOT_PAIRING_ROWS = RowThreshold("spark.creditroll.hotPairingRows", 2_000)
# Sets with more items than this are never sorted in a single task.
LARGE_SET_ROWS = RowThreshold("spark.creditroll.vastSetRows", 100_000)
# MinHash buckets with more texts than this are searched through an index.
LARGE_BUCKET_ROWS = RowThreshold("spark.creditroll.crowdedBucketRows", 1_000)
# Sharing a person with more credits than this is not enough to make two titles a candidate pair.
FREQUENT_PERSON_ROWS = RowThreshold("spark.creditroll.busyPersonRows", 200)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total source size of `df` is within the broadcast threshold.

    Uses file sizes, so no Spark job runs, and sources of unknown size never qualify. The bound
    holds for `df` itself only if its plan has no row fan-out; otherwise materialise it first.
    """
    return (
        _estimate_source_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def divide_broadcast_threshold(spark: SparkSession, num_steps: int) -> None:
    """Split the broadcast threshold across steps so their total stays within the original limit."""
    if (threshold := _get_sql_conf(spark).autoBroadcastJoinThreshold()) > 0:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold // num_steps)


def configure_task_size(scan_df: DataFrame, task_bytes: int) -> None:
    """Configure a file scan's session to read and shuffle with one task per `task_bytes`."""
    spark = scan_df.sparkSession
    split_bytes = min(task_bytes, _get_sql_conf(spark).filesMaxPartitionBytes())
    num_partitions = max(
        get_shuffle_partitions(scan_df), _estimate_source_bytes(scan_df) // task_bytes
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.shuffle.partitions", num_partitions)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_bytes_per_partition(df: DataFrame) -> int:
    """Estimate the source bytes of `df` per shuffle partition."""
    return _estimate_source_bytes(df) // get_shuffle_partitions(df)


def get_task_count(df: DataFrame) -> int:
    """Return the shuffle partition count, capped at one per core for small inputs."""
    num_partitions = get_shuffle_partitions(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(num_partitions, num_cores) if is_broadcastable(df) else num_partitions


def repartition_for_compute(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition before a step that is compute-intensive relative to its input size.

    The partition count is explicit because AQE would otherwise coalesce partitions by input size.
    """
    return df.repartition(get_task_count(df), *partition_cols)


def repartition_if_small(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition a small input that would run in a single task. Large inputs are not shuffled."""
    return repartition_for_compute(df, *partition_cols) if is_broadcastable(df) else df


def _estimate_source_bytes(df: DataFrame) -> int:
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()
