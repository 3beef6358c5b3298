"""Credits as a bipartite graph of people and titles.

People are never joined directly to each other. Values propagate from people to titles and back and
are aggregated at each node, so a crew of n people costs n rows per step rather than n squared.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.operators.joins import CachedLookupJoin
from creditroll.sources.tables import read_catalog


@dataclass(frozen=True)
class BipartiteGraph:
    """Graph edges prepared for repeated joins on `person_id` or `content_id`."""

    by_person: CachedLookupJoin
    by_content: CachedLookupJoin


@contextmanager
def open_network(edges: DataFrame) -> Iterator[BipartiteGraph]:
    graph = BipartiteGraph(
        CachedLookupJoin(edges, "person_id"), CachedLookupJoin(edges, "content_id")
    )
    try:
        yield graph
    finally:
        graph.by_person.close()
        graph.by_content.close()


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read credits for all roles as (`person_id`, `content_id`) edges, including orphans."""
    return read_catalog(spark, data_dir)["person_content"].select(
        "person_id", "content_id"
    )


def compute_degrees(edges: DataFrame, node_col: str, degree_col: str) -> DataFrame:
    """Count the edges for each value of `node_col`, returning the count as `degree_col`."""
    return edges.groupBy(node_col).agg(F.count("*").alias(degree_col))


def union_nodes(persons: DataFrame, contents: DataFrame, *columns: str) -> DataFrame:
    """Union person and title rows into one DataFrame with `kind` and `node_id` columns."""
    return persons.selectExpr(
        "'person' AS kind", "person_id AS node_id", *columns
    ).union(contents.selectExpr("'content'", "content_id", *columns))
