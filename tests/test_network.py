from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import plain
from tests.rows import HOUR, make_flight, write_input_tables

PARAMETRIZE_NETWORKS = pytest.mark.parametrize("data", ["sf0.1", "awkward", "chains"])


@pytest.fixture(scope="module")
def data_dirs(data_dirs, tmp_path_factory):
    """Add a graph that needs many iterations: a long directed path to a sink, a cycle, and a closed two-node cycle."""
    edges = [(f"C{stop:02}", f"C{stop + 1:02}", 2 * stop * HOUR) for stop in range(11)]
    edges += [(f"R{stop}", f"R{(stop + 1) % 9}", 0) for stop in range(9)]
    edges += [
        ("R0", "P1", 0),
        ("P1", "P2", 0),
        ("P2", "P1", 0),
        ("C00", "C05", 50 * HOUR),
    ]
    rows = [
        make_flight(f"{origin}{destination}{i}", departure_s, HOUR, origin, destination)
        for origin, destination, departure_s in edges
        for i in range(3)
    ]
    return {
        **data_dirs,
        "chains": write_input_tables(
            tmp_path_factory.mktemp("chains"), raw_flights=rows
        ),
    }


def weights(data_dir: str) -> tuple[list[str], np.ndarray]:
    route_counts = Counter(
        (row["origin"], row["destination"])
        for row in plain.flights_between_distinct_airports(data_dir)
    )
    codes = sorted({code for route in route_counts for code in route})
    index_by_code = {code: index for index, code in enumerate(codes)}
    matrix = np.zeros((len(codes), len(codes)))
    for (origin, destination), flight_count in route_counts.items():
        matrix[index_by_code[origin], index_by_code[destination]] = flight_count
    return codes, matrix


def compute_hop_distances(start: int, adjacency: np.ndarray) -> dict[int, int]:
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in np.flatnonzero(adjacency[node]):
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        if labels[node] < 0:
            labels[list(compute_hop_distances(node, adjacency))] = node
    return labels


def modularity(matrix: np.ndarray, labels: np.ndarray) -> float:
    expected = np.outer(matrix.sum(axis=1), matrix.sum(axis=1)) / matrix.sum()
    return (matrix - expected)[labels[:, None] == labels].sum() / matrix.sum()


@PARAMETRIZE_NETWORKS
@pytest.mark.parametrize("plan", ["airport_communities"])
def test_community_modularity_is_locally_optimal(result, data, data_dirs):
    codes, directed_weights = weights(data_dirs[data])
    matrix = directed_weights + directed_weights.T
    rows = result.sort_by("airport")
    strength = matrix.sum(axis=1)
    total_weight = matrix.sum()
    assert rows["airport"].to_pylist() == codes
    assert rows["strength"].to_pylist() == strength.tolist()
    communities, first_indices, labels = np.unique(
        rows["community"].to_pylist(), return_index=True, return_inverse=True
    )
    assert communities.tolist() == [codes[index] for index in first_indices]
    assert len(set(zip(labels, label_connected_components(matrix > 0)))) == len(
        communities
    )

    heaviest_edges = np.eye(len(codes), dtype=bool)[matrix.argmax(axis=1)]
    assert (
        modularity(matrix, labels)
        >= modularity(
            matrix, label_connected_components(heaviest_edges | heaviest_edges.T)
        )
        - 1e-12
    )

    membership = np.eye(len(communities))[labels]
    volume = strength @ membership
    weight_to_community = matrix @ membership
    merge_gains = (
        2
        * (membership.T @ weight_to_community - np.outer(volume, volume) / total_weight)
        / total_weight
    )
    assert (merge_gains - np.diag(merge_gains.diagonal())).max() <= 0.001
    move_scores = (
        weight_to_community
        - strength[:, None] * (volume - membership * strength[:, None]) / total_weight
    )
    assert (
        2
        * (move_scores - (move_scores * membership).sum(axis=1, keepdims=True))
        / total_weight
    ).max() <= 0.001


@PARAMETRIZE_NETWORKS
@pytest.mark.parametrize("plan", ["airport_pagerank"])
def test_pagerank_matches_exact_solution_within_tolerance(result, data, data_dirs):
    codes, matrix = weights(data_dirs[data])
    out_weights = matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, matrix / np.maximum(out_weights, 1), 1 / len(codes)
    )
    expected = np.linalg.solve(
        np.eye(len(codes)) - 0.85 * transition_matrix.T,
        np.full(len(codes), 0.15 / len(codes)),
    )
    rows = result.sort_by("airport")
    assert rows["airport"].to_pylist() == codes
    assert rows["destinations"].to_pylist() == (matrix > 0).sum(axis=1).tolist()
    np.testing.assert_allclose(rows["score"], expected, rtol=1e-3)
    assert sum(rows["score"].to_pylist()) == pytest.approx(1, abs=1e-12)


@PARAMETRIZE_NETWORKS
@pytest.mark.parametrize("plan", ["route_network_components"])
def test_components_match_breadth_first_search(result, data, data_dirs):
    codes, matrix = weights(data_dirs[data])
    adjacency = matrix + matrix.T >= 3
    degrees, expected = adjacency.sum(axis=1), {}
    for hub in sorted(np.flatnonzero(degrees), key=lambda node: -degrees[node]):
        if hub not in expected:
            hops = compute_hop_distances(hub, adjacency)
            expected.update(
                {
                    node: (
                        codes[node],
                        degrees[node],
                        codes[hub],
                        len(hops),
                        hops[node],
                    )
                    for node in hops
                }
            )
    assert sorted(tuple(row.values()) for row in result.to_pylist()) == sorted(
        expected.values()
    )


@PARAMETRIZE_NETWORKS
@pytest.mark.parametrize("plan", ["earliest_arrival_from_hub"])
def test_earliest_arrivals_match_connection_scan(result, data, data_dirs):
    legs = sorted(
        plain.flights_between_distinct_airports(data_dirs[data]),
        key=lambda leg: leg["firstseen"],
    )
    departures = Counter(leg["origin"] for leg in legs)
    source = min(departures, key=lambda code: (-departures[code], code))
    journeys = defaultdict(list, {source: [(-np.inf, 0)]})
    for leg in legs:
        leg_counts = [
            leg_count
            for arrival, leg_count in journeys[leg["origin"]]
            if arrival + 2700 <= leg["firstseen"]
        ]
        if leg_counts and leg["destination"] != source:
            journeys[leg["destination"]].append((leg["lastseen"], min(leg_counts) + 1))
    expected = {
        code: (
            source,
            min(candidates)[0] * 10**6,
            min(leg_count for _, leg_count in candidates),
        )
        for code, candidates in journeys.items()
        if candidates and code != source
    }
    columns = (
        result["source_airport"],
        result["earliest_arrival"].cast("int64"),
        result["fewest_flights"],
    )
    assert (
        dict(
            zip(
                result["airport"].to_pylist(),
                zip(*(column.to_pylist() for column in columns)),
            )
        )
        == expected
    )
