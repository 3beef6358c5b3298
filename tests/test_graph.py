"""Tests that compare the graph jobs with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from creditroll.graph.communities import collaboration_communities
from creditroll.graph.components import collaboration_components
from creditroll.graph.core import credit_core
from creditroll.graph.influence import credit_graph_influence
from tests.support import (
    assert_same_rows,
    make_credit_rows,
    write_data_dir,
    collect_sorted_rows,
    get_test_data_dir,
    read_table_rows,
)

CHAIN = [(person, person + step) for person in range(40) for step in (0, 1)]
HUGE_CREW = [(person, 100) for person in range(100, 180)]
HUGE_CAREER = [(100, content) for content in range(101, 150)]
BICLIQUE = list(product(range(200, 204), range(200, 204)))
# Forces cascading k-core pruning: each person or title is removed only after its successor.
SPARSE_TAIL = [(n + step, n) for n in range(204, 210) for step in (-2, -1, 0)]
ISOLATED_EDGES = [(-5, 2**40), (2**40, -5)]
EDGE_CASE_GRAPH = (
    CHAIN + HUGE_CREW + HUGE_CAREER + BICLIQUE + SPARSE_TAIL + ISOLATED_EDGES
)


@pytest.fixture(scope="module", params=["supplied", "odd_at_large_scale"])
def network(request, spark, large_scale, tmp_path_factory):
    """Return a session, a data directory and the adjacency sets of its credit graph."""
    session = spark
    data_dir = get_test_data_dir("sf0.01")
    if request.param != "supplied":
        graph_dir = tmp_path_factory.mktemp("graph")
        session = large_scale
        data_dir = write_data_dir(
            graph_dir, stored_person_content=make_credit_rows(EDGE_CASE_GRAPH)
        )
    neighbours = defaultdict(set)
    for credit in read_table_rows(data_dir, "stored_person_content"):
        person = ("person", credit["person_id"])
        content = ("content", credit["content_id"])
        neighbours[person].add(content)
        neighbours[content].add(person)
    return session, data_dir, dict(neighbours)


def reference_components(neighbours):
    unvisited = set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            & unvisited
        ):
            component = component | frontier
            unvisited = unvisited - frontier
        yield component


def test_connected_components_match_reference(network):
    session, data_dir, neighbours = network
    expected = []
    for component in reference_components(neighbours):
        persons = [node_id for node_type, node_id in component if node_type == "person"]
        component_stats = (min(persons), len(persons), len(component) - len(persons))
        expected += [(person, *component_stats) for person in persons]
    assert_same_rows(
        collect_sorted_rows(collaboration_components(session, data_dir)), expected
    )


def test_k_core_matches_reference(network):
    session, data_dir, neighbours = network
    core = set(neighbours)
    while low_degree_nodes := {
        node for node in core if len(neighbours[node] & core) < 3
    }:
        core -= low_degree_nodes
    expected = [
        (*node, len(neighbours[node] & core), len(neighbours[node])) for node in core
    ]
    assert_same_rows(collect_sorted_rows(credit_core(session, data_dir)), expected)


def test_pagerank_scores_are_within_one_percent_of_reference(network):
    session, data_dir, neighbours = network
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(120):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(neighbours)
            + 0.85 * sum(map(contributions.get, adjacent_nodes))
            for node, adjacent_nodes in neighbours.items()
        }
    actual = collect_sorted_rows(credit_graph_influence(session, data_dir))
    assert {
        (node_type, node): score for node_type, node, _, score in actual
    } == pytest.approx(scores, 0.01)
    assert all(
        degree == len(neighbours[node_type, node])
        for node_type, node, degree, _ in actual
    )


def test_communities_have_high_modularity_and_stay_within_components(network):
    session, data_dir, neighbours = network
    actual = collect_sorted_rows(collaboration_communities(session, data_dir))
    community = {(node_type, node_id): label for node_type, node_id, label in actual}
    assert len(actual) == len(neighbours) and community.keys() == neighbours.keys()
    labels = [
        {community[node] for node in component}
        for component in reference_components(neighbours)
    ]
    assert sum(map(len, labels)) == len(set(community.values()))

    edge_labels = [
        (community[src], community[dst]) for src in community for dst in neighbours[src]
    ]
    internal_fraction = sum(
        src_label == dst_label for src_label, dst_label in edge_labels
    ) / len(edge_labels)
    volumes = Counter(src_label for src_label, _ in edge_labels).values()
    assert (
        internal_fraction - sum((volume / len(edge_labels)) ** 2 for volume in volumes)
        >= 0.5
    )
