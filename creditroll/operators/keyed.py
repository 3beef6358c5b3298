"""Per-key deduplication and aggregation, unions and row counts.

Deduplication uses aggregation instead of a window function. With map-side partial aggregation,
even a key with a third of the data shuffles only one row per task.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key_exprs: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest `order` per key. Keys and order are SQL expressions."""
    return _select_row_per_key(df, key_exprs, order, F.min_by)


def last_per_key(df: DataFrame, key_exprs: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest `order` per key. Keys and order are SQL expressions."""
    return _select_row_per_key(df, key_exprs, order, F.max_by)


def deterministic_max_by(value: str, score: str) -> Column:
    """Aggregate to the `value` with the highest numeric `score`. Both are SQL expressions.

    Unlike `max_by`, this is deterministic: ties go to the lowest value. Null scores are ignored.
    """
    return F.expr(
        f"min(nvl2({score}, struct(-({score}), {value} AS value), NULL)).value"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_keys_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a DataFrame of the keys that a report must include even if they have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def count_rows_by_table(
    spark: SparkSession, **tables_by_metric: Mapping[str, DataFrame]
) -> DataFrame:
    """Return row counts, including zeros: one row per `table_name`, one column per keyword."""
    table_names = sorted(
        {name for tables in tables_by_metric.values() for name in tables}
    )
    tagged_dfs = [
        create_keys_df(spark, "table_name", table_names).withColumn("figure", F.lit(""))
    ]
    for metric, tables in tables_by_metric.items():
        for name, df in tables.items():
            tagged_dfs.append(
                df.selectExpr(f"'{name}' AS table_name", f"'{metric}' AS figure")
            )
    counts = (
        F.count_if(F.col("figure") == metric).alias(metric)
        for metric in tables_by_metric
    )
    return union_all(tagged_dfs).groupBy("table_name").agg(*counts)


def _select_row_per_key(
    df: DataFrame,
    key_exprs: Sequence[str],
    order: str,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in key_exprs]
    return (
        df.groupBy(*map(F.expr, key_exprs))
        .agg(agg_func(F.struct(*value_cols), F.expr(order)).alias("winner"))
        .select(
            *(
                column if column in key_exprs else f"winner.{column}"
                for column in df.columns
            )
        )
    )
