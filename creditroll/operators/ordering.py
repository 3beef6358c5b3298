"""Running totals, row numbers and top-k lists that never sort a large group in one task.

Rows are range partitioned by sort order, with the partition ID in `slice`. Range boundaries are
sampled, so the result is materialised to give every later read and retry the same partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditroll.runtime.scratch import materialise, materialise_for_size_stats
from creditroll.runtime.sizing import is_broadcastable

SortOrder = Sequence[Column | str]


def with_range_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add `slice`, a range partition ID that increases with `order`."""
    if is_broadcastable(rows):
        return rows.withColumn("slice", F.lit(0))
    return materialise(
        rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id())
    )


def with_row_number(rows: DataFrame, output_col: str, order: SortOrder) -> DataFrame:
    """Add a global 1-based row number by `order`, shuffling the rows only once."""
    partitioned = materialise(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "slice": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    # One offset per partition, chosen so that its last row number is the cumulative row count.
    offsets = (
        partitioned.groupBy("slice")
        .agg(F.count("*").alias("size"), F.max("position").alias("last_position"))
        .selectExpr("slice", "sum(size) OVER (ORDER BY slice) - last_position AS shift")
    )
    row_number = F.col("position") + F.col("shift")
    return partitioned.join(F.broadcast(offsets), "slice").select(
        *rows.columns, row_number.alias(output_col)
    )


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value_expr: str,
    order: SortOrder,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of the SQL expression `value_expr`, including the current row.

    Sums are grouped by the `per` columns, which must not be null. Each range partition is summed
    independently and then offset by the group's total from earlier partitions.
    """
    running_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(F.expr(value_expr))
    if is_broadcastable(rows):
        return rows.withColumn(output_col, total.over(running_window.partitionBy(*per)))

    partitioned = with_range_partition(rows, [*per, *order])
    preceding_window = (
        Window.partitionBy(*per)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start earlier, so there is at most one row per partition.
    offsets = (
        partitioned.groupBy(*per, "slice")
        .agg(total.alias("carried"))
        .withColumn("carried", F.sum("carried").over(preceding_window))
        .filter("carried IS NOT NULL")
    )
    local_total = total.over(running_window.partitionBy(*per, "slice"))
    return partitioned.join(F.broadcast(offsets), [*per, "slice"], "left").select(
        *rows.columns, (local_total + F.expr("coalesce(carried, 0)")).alias(output_col)
    )


def rank_rows(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Return all rows sorted by `order`, with a 1-based `rank` as the first column."""
    ranked = _with_rank(materialise_for_size_stats(rows), order)
    return ranked.select("rank", *rows.columns).orderBy("rank")


def take_top_n(rows: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows with a leading `rank`. Each task emits only its own top rows."""
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return rows.orderBy(*order).limit(limit).select(rank, *rows.columns)


def top_per_group(
    rows: DataFrame, per: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with their `rank`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit in every task
    before the shuffle, so even a huge group shuffles only `limit` rows per task. For larger limits,
    ranks are computed using range partitions.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        group_window = Window.partitionBy(*per).orderBy(*order)
        ranked = rows.withColumn("rank", F.row_number().over(group_window))
    else:
        ranked = _with_rank(rows, order, per)
    return ranked.filter(F.col("rank") <= limit)


def _with_rank(rows: DataFrame, order: SortOrder, per: Sequence[str] = ()) -> DataFrame:
    ranked = with_running_total(rows, "rank", "1", order, per)
    return ranked.withColumn("rank", F.col("rank").try_cast("int"))
