"""Mergeable quantile sketches with bounded relative error (DDSketch; Masson, Rim and Lee, 2019).

A sketch is a table of counts per key and logarithmic `bucket`. Sketches merge by summing counts,
which each task pre-aggregates before the shuffle. A hot key therefore costs no more than any other,
and the result is independent of partitioning and merge order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
# Smaller values are treated as 0. The range from here to a billion spans about 3,500 buckets.
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_INDEXABLE_VALUE, _BUCKET_GROWTH_FACTOR)) - 1


def build_sketches(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key. Values must be non-negative; nulls are ignored."""
    bucket = F.when(
        F.col(value_col) >= MIN_INDEXABLE_VALUE,
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value_col)),
    )
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(
        *key_cols, bucket.otherwise(_ZERO_BUCKET).alias("bucket")
    ).count()


def merge_sketches(sketches: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge sketches with the same key by summing their bucket counts."""
    return sketches.groupBy(*key_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, key_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge sketches by key and return the value `count` and one column per named quantile."""
    key_window = Window.partitionBy(*key_cols)
    cumulative_df = merge_sketches(sketches, key_cols).withColumns(
        {
            "reached": F.sum("count").over(key_window.orderBy("bucket")),
            "total": F.sum("count").over(key_window),
        }
    )
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimate = F.when(F.col("bucket") > _ZERO_BUCKET, bucket_value).otherwise(0.0)
    quantile_cols = (
        F.min(F.when(F.col("reached") >= quantile * F.col("total"), estimate)).alias(
            name
        )
        for name, quantile in quantiles.items()
    )
    return cumulative_df.groupBy(*key_cols).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
