"""PageRank for people and titles, iterated until every score meets a proven error bound.

The state is each person's `flow`: their score per edge, in units of the per-node teleport
probability. Each iteration propagates flows to titles and back, scaling the error by the damping
factor squared. Momentum (Polyak, 1964) improves this from 0.72 to 0.31 at the default damping.

The convergence criterion splits each score update into two parts and allocates half the tolerance
to each. The part below `residual_tolerance` teleport units adds at most that relative error to any
score. The remaining `excess` per edge changes any flow by at most excess / (1 - damping squared).
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.graph.network import (
    union_nodes,
    compute_degrees,
    open_network,
    read_edges,
)
from creditroll.runtime.scratch import IterationCheckpoints, materialise

log = logging.getLogger(__name__)


def credit_graph_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank centrality for each person and title in the credit graph, to within 1%.

    Scores sum to 1. Unlike a raw credit count, a score also increases with the scores of the
    neighbouring titles or people.
    """
    return page_rank(read_edges(spark, data_dir))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Return each node's degree (`edges`) and PageRank `score`, within a relative `tolerance`."""
    contraction_factor = damping**2
    residual_tolerance = tolerance / 2
    checkpoints = IterationCheckpoints(keep=1)
    state, graph_metrics = checkpoints.save(
        compute_degrees(edges, "person_id", "edges"),
        persons="count(*)",
        edges="coalesce(sum(edges), 1)",
    )
    num_titles = edges.select("content_id").distinct().count()
    # Initialise flows so the total score across people already equals its converged value.
    initial_inflow = (
        damping
        * (num_titles + damping * graph_metrics["persons"])
        / (1 - contraction_factor)
        / graph_metrics["edges"]
    )
    state = state.withColumns(
        {"flow": 1 / F.col("edges") + initial_inflow, "velocity": F.lit(0.0)}
    )

    with open_network(edges) as graph:

        def compute_title_flows(persons: DataFrame) -> DataFrame:
            incoming_flows = graph.by_person.join(persons.select("person_id", "flow"))
            return _aggregate_incoming_flow(incoming_flows, "content_id", damping)

        error_bound = math.inf
        while error_bound > tolerance:
            incoming_flows = graph.by_content.join(
                compute_title_flows(state).drop("edges")
            )
            state, metrics = checkpoints.save(
                _advance(
                    state,
                    _aggregate_incoming_flow(incoming_flows, "person_id", damping),
                    contraction_factor,
                    residual_tolerance,
                ),
                excess="greatest(max(excess), 0)",
                least_flow="coalesce(min(swept), 1)",
            )
            max_flow_error = (
                metrics["excess"] * contraction_factor / (1 - contraction_factor)
            )
            if metrics["least_flow"] > 0:
                error_bound = (
                    residual_tolerance + max_flow_error / metrics["least_flow"]
                )
            log.info("Influence scores are within %.2f%%", 100 * error_bound)
        persons = state.selectExpr("person_id", "edges", "swept AS flow")
        titles = materialise(compute_title_flows(persons))

    teleport_probability = (1 - damping) / max(graph_metrics["persons"] + num_titles, 1)
    nodes = union_nodes(persons, titles, "edges", "flow")
    return nodes.withColumn(
        "score", F.col("flow") * F.col("edges") * teleport_probability
    ).drop("flow")


def _aggregate_incoming_flow(
    incoming_flows: DataFrame, node_col: str, damping: float
) -> DataFrame:
    """Aggregate incoming flows into each node's degree (`edges`) and updated `flow`."""
    flow = (1 + damping * F.sum("flow")) / F.count("*")
    return incoming_flows.groupBy(node_col).agg(
        F.count("*").alias("edges"), flow.alias("flow")
    )


def _advance(
    state: DataFrame,
    propagated_flows: DataFrame,
    contraction_factor: float,
    residual_tolerance: float,
) -> DataFrame:
    """Apply a momentum update to each flow, storing the propagated value in `swept`."""
    sqrt_gap = math.sqrt(1 - contraction_factor)
    step_size = 4 / (1 + sqrt_gap) ** 2
    momentum = ((1 - sqrt_gap) / (1 + sqrt_gap)) ** 2
    residual = F.col("swept") - F.col("flow")
    velocity = step_size * residual + momentum * F.col("velocity")
    return (
        propagated_flows.selectExpr("person_id", "flow AS swept")
        .join(state.drop("swept"), "person_id")
        .select(
            "person_id",
            "edges",
            "swept",
            (F.abs(residual) - residual_tolerance / F.col("edges")).alias("excess"),
            (F.col("flow") + velocity).alias("flow"),
            velocity.alias("velocity"),
        )
    )
