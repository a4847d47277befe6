"""Tests for shortest-path routing against a Floyd-Warshall reference implementation."""

import math
from collections import Counter
from itertools import pairwise, product

import pytest

from haulsight.network import jobs
from haulsight.operators.paths import shortest_paths
from tests.building import make_df
from tests.comparing import assert_same_rows, connect_duckdb, collect_tuples

EDGE_CASE_AND_MEDIUM_DATASETS = pytest.mark.parametrize(
    "data_dir", ["awkward", "medium"], indirect=True
)
EDGES_SCHEMA = "node string, next_node string, step long"


def all_pairs_shortest_paths(
    edge_weights: dict[tuple[str, str], float],
) -> dict[tuple[str, str], tuple[float, int]]:
    """Return the shortest path's (length, hop count) for each connected region pair, breaking ties by fewest hops."""
    shortest = {pair: (length, 1) for pair, length in edge_weights.items()}
    regions = {region for pair in edge_weights for region in pair}
    for via, start, end in product(regions, repeat=3):
        if (start, via) in shortest and (via, end) in shortest:
            candidate = tuple(map(sum, zip(shortest[start, via], shortest[via, end])))
            shortest[start, end] = min(
                candidate, shortest.get((start, end), (math.inf, 0))
            )
    return shortest


@EDGE_CASE_AND_MEDIUM_DATASETS
def test_shortest_road_distances(spark, data_dir):
    conn = connect_duckdb(data_dir)
    listed_distances = {
        (start, end): km
        for start, end, km in conn.sql("FROM lane_distances").fetchall()
        if km > 0
    }
    edge_weights = {
        (end, start): km for (start, end), km in listed_distances.items()
    } | listed_distances
    lanes = conn.sql(
        "SELECT origin_region AS o, destination_region AS d FROM raw_shipments WHERE o != d"
    ).fetchall()
    shortest = all_pairs_shortest_paths(edge_weights)

    expected = [
        (*lane, n, edge_weights.get(lane), *shortest.get(lane, (None, None)))
        for lane, n in Counter(lanes).items()
    ]
    assert_same_rows(jobs.shortest_road_distances(spark, data_dir), expected)


@EDGE_CASE_AND_MEDIUM_DATASETS
def test_fastest_relay_routes(spark, data_dir):
    lanes = connect_duckdb(data_dir).sql("""
        SELECT origin_region, destination_region, avg(days), list(days) FILTER (shipping_mode = 'Express')
        FROM (SELECT *, actual_delivery_date - order_date AS days FROM raw_shipments)
        WHERE days >= 0 AND origin_region != destination_region
        GROUP BY ALL
    """).fetchall()
    edge_weights = {
        (start, end): sum(days) / len(days)
        for start, end, _, days in lanes
        if len(days or []) >= 5
    }
    shortest = all_pairs_shortest_paths(edge_weights)

    result = collect_tuples(jobs.fastest_relay_routes(spark, data_dir))

    expected = [
        (start, end, days, shortest.get((start, end), [None])[0])
        for start, end, days, _ in lanes
    ]
    assert_same_rows([row[:4] for row in result], expected)
    for start, end, _, days, route in result:
        assert (route is None) == (days is None)
        if route:
            assert (route[0], route[-1], len(set(route))) == (start, end, len(route))
            assert sum(edge_weights[edge] for edge in pairwise(route)) == pytest.approx(
                days
            )


def test_shortest_paths_minimises_length_then_hop_count(spark):
    edges = [(f"n{n}", f"n{n + 1}", 1) for n in range(25)] + [
        ("n0", "n25", 26),
        ("n0", "n2", 2),
    ]

    paths_df = shortest_paths(
        make_df(spark, [("n0",)], "source string"), make_df(spark, edges, EDGES_SCHEMA)
    )

    assert collect_tuples(paths_df.filter("node = 'n25'"), "length", "legs") == [
        (25, 24)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_shortest_paths_ignores_zero_weight_cycles(spark):
    edges = [("a", "b", 0), ("b", "a", 0), ("b", "c", 0), ("c", "b", 0)]

    paths_df = shortest_paths(
        make_df(spark, [("a",)], "source string"),
        make_df(spark, edges, EDGES_SCHEMA),
        with_route=True,
    )

    assert_same_rows(
        paths_df.select("route"), [(["a"],), (["a", "b"],), (["a", "b", "c"],)]
    )
