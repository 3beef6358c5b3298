"""Shortest paths from a source person using breadth-first search (BFS)."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.graph.network import compute_degrees, open_network, read_edges
from creditroll.runtime.scratch import IterationCheckpoints

log = logging.getLogger(__name__)


def compute_shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the distance (`degree`) and `via_person_id` of everyone reachable from `sources`.

    Neighbours of the frontier can only be in the previous, current or next BFS level. Each
    iteration therefore anti-joins against just two levels and writes only newly visited people.
    """
    checkpoints = IterationCheckpoints()
    frontier, _ = checkpoints.save(
        sources.selectExpr("person_id", "0 AS degree", "bigint(NULL) AS via_person_id")
    )
    prev_frontier = frontier
    min_predecessor = F.min("via_person_id").alias("via_person_id")
    with open_network(edges) as graph:
        for distance in count(1):
            messages = frontier.selectExpr("person_id", "person_id AS via_person_id")
            titles = (
                graph.by_person.join(messages)
                .groupBy("content_id")
                .agg(min_predecessor)
            )
            next_frontier = (
                graph.by_content.join(titles)
                .groupBy("person_id")
                .agg(F.lit(distance).alias("degree"), min_predecessor)
                .join(frontier.union(prev_frontier), "person_id", "left_anti")
            )
            prev_frontier = frontier
            frontier, metrics = checkpoints.save(next_frontier, persons="count(*)")
            log.info("%d people are at degree %d", metrics["persons"], distance)
            if not metrics["persons"]:
                return checkpoints.together()


def degrees_of_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance in shared titles from the most credited person.

    The distance is null if unreachable. `via_person_id` is the lowest ID among neighbours one hop
    closer to the source, so following it reconstructs a shortest path.
    """
    edges = read_edges(spark, data_dir)
    persons = compute_degrees(edges, "person_id", "credits")
    source = persons.orderBy(F.desc("credits"), "person_id").limit(1)
    return persons.select("person_id").join(
        compute_shortest_distances(edges, source), "person_id", "left"
    )
