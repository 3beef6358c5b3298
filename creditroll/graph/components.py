"""Connected components by graph contraction (based on Bögeholz, Brand and Todor, 2020).

Each iteration merges a node into the lowest-ranked node it shares a group with. Ranks are random,
so even a long chain shrinks by a constant factor and the next iteration reads a smaller graph.
"""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.graph.network import read_edges
from creditroll.operators.joins import lookup_join
from creditroll.runtime.scratch import (
    IterationCheckpoints,
    materialise,
    materialise_with_metrics,
)

log = logging.getLogger(__name__)

# Reuse random ranks for several iterations so a contracted node can keep absorbing its leaves.
_PASSES_PER_SEED = 8


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all credited people into connected components based on shared titles.

    Each component is identified by its lowest `person_id` and includes person and title counts.
    Small components indicate isolated groups or missing credits.
    """
    edges = read_edges(spark, data_dir)
    labels = label_connected_components(edges.toDF("node", "group")).withColumnRenamed(
        "node", "person_id"
    )
    # Assign each title to one credited person so it is counted once in its component.
    title_representatives = edges.groupBy("content_id").agg(
        F.min("person_id").alias("person_id")
    )
    persons = materialise(
        edges.selectExpr("person_id", "0 AS contents")
        .union(title_representatives.selectExpr("person_id", "1 AS contents"))
        .groupBy("person_id")
        .agg(F.sum("contents").alias("contents"))
        .join(labels, "person_id", "left")
        .withColumn("label", F.coalesce("label", "person_id"))
    )
    components = persons.groupBy("label").agg(
        F.min("person_id").alias("component_id"),
        F.count("*").alias("component_persons"),
        F.sum("contents").alias("component_contents"),
    )
    return lookup_join(persons.drop("contents"), components, "label").drop("label")


def label_connected_components(memberships: DataFrame) -> DataFrame:
    """Assign each `node` a component `label`, connecting nodes transitively by shared `group`.

    Nodes that share no group with another node are omitted.
    """
    checkpoints = IterationCheckpoints(keep=1)
    label_history = []
    for iteration in count():
        seed = iteration // _PASSES_PER_SEED
        with_leaders = lookup_join(
            memberships, _select_group_leaders(memberships, seed), "group"
        )
        label_updates, metrics = materialise_with_metrics(
            _compute_label_updates(with_leaders, seed), torn="count_if(is_torn)"
        )
        label_history.append(label_updates.drop("is_torn"))
        log.info("%d nodes still join groups with different leaders", metrics["torn"])
        # Once no node has multiple leaders, all groups in a component share the same leader.
        if not metrics["torn"]:
            return _resolve_label_history(label_history)
        relabelled = lookup_join(
            with_leaders, label_history[-1], "node", skew_of=memberships
        )
        memberships, _ = checkpoints.save(
            relabelled.selectExpr("label AS node", "group").distinct()
        )


def _select_group_leaders(memberships: DataFrame, seed: int) -> DataFrame:
    """Select the lowest-ranked node in each group with more than one node."""
    leader = F.min_by("node", F.xxhash64("node", F.lit(seed))).alias("leader")
    groups = memberships.groupBy("group").agg(leader, F.count("*").alias("nodes"))
    return groups.filter("nodes > 1").drop("nodes")


def _compute_label_updates(with_leaders: DataFrame, seed: int) -> DataFrame:
    """Set each node's `label` to its lowest-ranked leader. `is_torn` flags multiple leaders."""
    return with_leaders.groupBy("node").agg(
        F.min_by("leader", F.xxhash64("leader", F.lit(seed))).alias("label"),
        (F.min("leader") != F.max("leader")).alias("is_torn"),
    )


def _resolve_label_history(label_history: list[DataFrame]) -> DataFrame:
    """Compose the label mappings of all iterations, from the last (and smallest) to the first."""
    labels = label_history[-1]
    for label_updates in reversed(label_history[:-1]):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = lookup_join(label_updates, final_labels, "label", "left")
        labels = labels.select("node", F.coalesce("final", "label").alias("label"))
    return labels
