"""Community detection by modularity-based label propagation (based on Barber, 2007).

Each title starts in its own community. People and titles then alternately join the community where
their edge count most exceeds the count expected for its volume. Alternating updates prevent
oscillation, and the expected-edge penalty stops a very large title from absorbing every node.
Labels propagate only along edges, so disconnected nodes never share a community.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.graph.network import (
    union_nodes,
    compute_degrees,
    open_network,
    read_edges,
)
from creditroll.operators.joins import CachedLookupJoin, lookup_join
from creditroll.runtime.scratch import (
    IterationCheckpoints,
    Metrics,
    materialise_with_metrics,
)
from creditroll.runtime.sizing import HOT_KEY_ROWS

log = logging.getLogger(__name__)

# Round gains to this fraction of an edge. Ties favour the larger community, merging fragments.
GAIN_STEP = 0.25


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group people and titles into densely connected collaboration communities.

    `community_id` is an arbitrary label. The number of communities is determined by the data.
    """
    return union_nodes(*find_communities(read_edges(spark, data_dir)), "community_id")


def find_communities(
    edges: DataFrame, min_modularity_gain: float = 0.04
) -> tuple[DataFrame, DataFrame]:
    """Return the `community_id` assignments for people and titles as two DataFrames.

    Stop when an iteration improves modularity by less than `min_modularity_gain`.
    """
    person_degrees = compute_degrees(edges, "person_id", "career")
    content_degrees = compute_degrees(edges, "content_id", "crew")
    weighted_edges, graph_metrics = materialise_with_metrics(
        lookup_join(
            lookup_join(edges, person_degrees, "person_id"),
            content_degrees,
            "content_id",
            skew_of=edges,
        ),
        edges="greatest(count(*), 1)",
        career="coalesce(max(career), 0)",
        crew="coalesce(max(crew), 0)",
    )
    num_edges = graph_metrics["edges"]

    checkpoints = IterationCheckpoints(keep=2)
    candidates = weighted_edges.selectExpr(
        "*", "content_id AS community_id", "crew AS volume"
    )
    modularity = 0.0
    with open_network(weighted_edges) as graph:
        while True:
            persons, _ = checkpoints.save(
                _select_communities(
                    candidates, "person_id", "career", graph_metrics
                ).drop("gain")
            )
            candidates = _get_candidate_communities(graph.by_person, persons)
            contents, metrics = checkpoints.save(
                _select_communities(candidates, "content_id", "crew", graph_metrics),
                gain="coalesce(sum(gain), 0)",
            )
            prev_modularity, modularity = modularity, metrics["gain"] / num_edges
            log.info("Communities have a modularity of %.3f", modularity)
            if modularity - prev_modularity < min_modularity_gain:
                return persons.drop("degree"), contents.drop("degree", "gain")
            candidates = _get_candidate_communities(graph.by_content, contents)


def _get_candidate_communities(edges: CachedLookupJoin, labels: DataFrame) -> DataFrame:
    """Join each edge to its labelled endpoint's `community_id` and that community's `volume`."""
    volumes = labels.groupBy("community_id").agg(F.sum("degree").alias("volume"))
    return edges.join(
        lookup_join(labels.drop("degree", "gain"), volumes, "community_id")
    )


def _select_communities(
    candidates: DataFrame, node_col: str, degree_col: str, graph_metrics: Metrics
) -> DataFrame:
    """Select the best community for each node, using a single shuffle except for hot keys."""
    hot_key_threshold = HOT_KEY_ROWS.for_session_of(candidates)
    candidates = candidates.select(node_col, degree_col, "community_id", "volume")
    regular_rows = candidates.filter(F.col(degree_col) <= hot_key_threshold)
    skewed_rows = candidates.filter(F.col(degree_col) > hot_key_threshold)
    best_candidates = _select_best_candidates(
        regular_rows.repartition(node_col), node_col, degree_col, graph_metrics["edges"]
    )
    if graph_metrics[degree_col] <= hot_key_threshold:
        return best_candidates
    return best_candidates.union(
        _select_best_candidates(
            skewed_rows, node_col, degree_col, graph_metrics["edges"]
        )
    )


def _select_best_candidates(
    candidates: DataFrame, node_col: str, degree_col: str, num_edges: int
) -> DataFrame:
    """Return each node's `degree`, best `community_id` and `gain` (actual minus expected edges)."""
    gain = F.count("*") - F.col("degree") * (F.col("volume") / num_edges)
    tie_breaker = F.pmod(F.xxhash64("community_id"), F.lit(2**20)) / 2**20
    score = F.rint(F.col("gain") / GAIN_STEP) + (F.col("volume") + tie_breaker) / (
        num_edges + 1
    )
    return (
        candidates.withColumnRenamed(degree_col, "degree")
        .groupBy(node_col, "degree", "community_id", "volume")
        .agg(gain.alias("gain"))
        .withColumn("merit", score)
        .groupBy(node_col, "degree")
        .agg(
            *(
                F.max_by(column, "merit").alias(column)
                for column in ("community_id", "gain")
            )
        )
    )
