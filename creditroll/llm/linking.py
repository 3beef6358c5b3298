"""Connected-component clustering helpers shared by line and document deduplication."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.graph.components import label_connected_components
from creditroll.operators.joins import lookup_join
from creditroll.runtime.scratch import materialise, materialise_with_metrics

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def label_linked_nodes(edges: DataFrame) -> DataFrame:
    """Assign each `node` in `edges` (`low`, `high`) the `label` of its connected component."""
    return label_connected_components(materialise(_build_star_memberships(edges)))


def merge_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign the same `label` to all rows whose labels are connected by `edges` (`low`, `high`)."""
    memberships, metrics = materialise_with_metrics(
        _build_star_memberships(edges), members="count(*)"
    )
    if not metrics["members"]:
        return df
    label_mapping = label_connected_components(memberships).selectExpr(
        "node AS label", "label AS merged"
    )
    relabelled = lookup_join(df, label_mapping, "label", "left")
    return materialise(
        relabelled.withColumn("label", F.coalesce("merged", "label")).drop("merged")
    )


def _build_star_memberships(edges: DataFrame) -> DataFrame:
    endpoints = F.explode(F.array("low", "high")).alias("node")
    return edges.select(endpoints, F.col("low").alias("group")).distinct()


def with_label_min(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add `output_col`, the minimum of `input_col` over rows with the same `label`."""
    return lookup_join(
        df, df.groupBy("label").agg(F.min(input_col).alias(output_col)), "label"
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, have Spark delete each step's shuffle files once its table is written.

    Otherwise they accumulate on the executors' disks until garbage collection happens to run.
    """
    return with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def with_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, restoring its previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
