"""Compute the k-core of the credit graph by iteratively pruning low-degree nodes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.graph.network import (
    union_nodes,
    compute_degrees,
    open_network,
    read_edges,
)
from creditroll.operators.joins import lookup_join
from creditroll.runtime.scratch import IterationCheckpoints, materialise

log = logging.getLogger(__name__)


def credit_core(spark: SparkSession, data_dir: str, min_credits: int = 3) -> DataFrame:
    """Return the people and titles in the credit graph's k-core, where k is `min_credits`.

    People and titles with fewer credits are removed repeatedly until convergence. The result is
    the subset of the catalogue that is dense enough for network analysis.
    """
    edges = read_edges(spark, data_dir)
    edges_by_node = union_nodes(edges, edges).groupBy("kind", "node_id")
    credit_counts = edges_by_node.agg(F.count("*").alias("all_credits"))
    return k_core(edges, min_credits).join(credit_counts, ["kind", "node_id"])


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return nodes and their `core_credits` in the largest subgraph with all degrees at least `k`.

    The state is the set of remaining people, and each iteration prunes both titles and people.
    The edges are rewritten only once more than half of them have been removed.
    """

    def filter_by_min_degree(remaining_edges: DataFrame, node_col: str) -> DataFrame:
        return compute_degrees(remaining_edges, node_col, "core_credits").filter(
            F.col("core_credits") >= k
        )

    checkpoints = IterationCheckpoints(keep=1)
    metric_exprs = {"persons": "count(*)", "edges": "coalesce(sum(core_credits), 0)"}
    persons, initial_metrics = checkpoints.save(
        filter_by_min_degree(edges, "person_id"), **metric_exprs
    )
    prev_person_count, metrics = None, initial_metrics
    with open_network(edges) as graph:
        while True:
            active_edges = graph.by_person.join(persons.select("person_id"))
            contents = filter_by_min_degree(active_edges, "content_id")
            if metrics["persons"] == prev_person_count:
                return union_nodes(persons, materialise(contents), "core_credits")
            content_ids = contents.select("content_id")
            if 2 * metrics["edges"] < initial_metrics["edges"]:
                compacted_edges = materialise(
                    lookup_join(active_edges, content_ids, "content_id", skew_of=edges)
                )
                break
            prev_person_count = metrics["persons"]
            remaining_persons = filter_by_min_degree(
                graph.by_content.join(content_ids), "person_id"
            )
            persons, metrics = checkpoints.save(remaining_persons, **metric_exprs)
            log.info("%d people are left in the core", metrics["persons"])
    return k_core(compacted_edges, k)
