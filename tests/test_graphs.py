"""Tests comparing connected components, shortest paths and duplicate-city edges with brute-force results."""

import heapq
import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from deadhead.operators import components
from deadhead.operators.places import NEAR_DEGREES, build_duplicate_city_edges
from deadhead.operators.routes import with_route_miles
from deadhead.schemas import TABLES
from tests.builders import read_table, values


def reference_connected_components(edges):
    component_by_node = {}
    for src, dst in edges:
        if src != dst and dst not in component_by_node.get(src, ()):
            merged = component_by_node.get(
                src, frozenset([src])
            ) | component_by_node.get(dst, frozenset([dst]))
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def dijkstra(adjacency, origin):
    distances, queue = {}, [(0.0, origin)]
    while queue:
        miles, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = miles
            for neighbor, edge_miles in adjacency[node]:
                if neighbor not in distances:
                    heapq.heappush(queue, (miles + edge_miles, neighbor))
    return distances


def test_connected_components_converge_quickly_on_chain_star_and_random_edges(
    spark, monkeypatch
):
    randrange = random.Random(5).randrange
    chain_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(5000, node) for node in range(5001, 5400)]
    misc_edges = [(randrange(-300, -1), randrange(-300, -1)) for _ in range(120)] + [
        (9000, 9000),
        (1, 0),
        (1, 0),
    ]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, *misc_edges, (None, 9001)], "one long, other long"
    )

    materialize_calls = []
    original_materialize = components.materialize
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: materialize_calls.append(df) or original_materialize(df),
    )
    members = defaultdict(set)
    for node, component in components.connected_components(edges_df).collect():
        members[component].add(node)

    assert set(map(frozenset, members.values())) == reference_connected_components(
        [*chain_edges, *star_edges, *misc_edges]
    )
    assert all(component in nodes for component, nodes in members.items())
    assert len(materialize_calls) < 15


def test_routes_use_only_valid_directed_lanes(spark):
    hops = [(f"P{index}", f"P{index + 1}", 1.0) for index in range(6)]
    invalid_lanes = [
        ("P0", "zero", 0.0),
        ("P0", "minus", -1.0),
        ("P0", "nan", math.nan),
        ("P0", "inf", math.inf),
    ]
    lanes_df = spark.createDataFrame(
        [*hops, *invalid_lanes, ("P0", "P6", 50.0), ("P3", "P3", 1.0)],
        TABLES["lane_miles"],
    )
    trips = [
        ("P0", "P6"),
        ("P6", "P1"),
        ("P0", "nowhere"),
        *(lane[:2] for lane in invalid_lanes),
    ]
    routes_df = with_route_miles(
        spark.createDataFrame(trips, "origin string, destination string"), lanes_df
    )
    expected = [
        (*trip, 6.0 if trip == ("P0", "P6") else None) for trip in sorted(trips)
    ]
    assert values(routes_df, "origin", "destination", "route_miles") == expected


def test_duplicate_city_edges_yield_same_components_as_pairwise_matching(spark):
    rng = random.Random(11)

    def random_coordinate(center):
        return center + rng.choice([rng.uniform(-0.6, 0.6), rng.randrange(-8, 8) / 16])

    def is_within_one_edit(left, right):
        shorter, longer = sorted((left, right), key=len)
        return left == right or any(
            longer[:index] + longer[index + 1 :]
            == shorter[:index] + shorter[index + (len(left) == len(right)) :]
            for index in range(len(longer))
        )

    def is_duplicate(left, right):
        names = (city[1].lower().strip(" ") for city in (left, right))
        is_near = (
            abs(left[3] - right[3]) < NEAR_DEGREES
            and abs(left[4] - right[4]) < NEAR_DEGREES
        )
        return (
            is_near
            and left[2].lower().strip() == right[2].lower().strip()
            and is_within_one_edit(*names)
        )

    def random_name():
        return "".join(rng.choices("abÉ😀 ", k=rng.randrange(4)))

    cities = [
        (
            code,
            random_name(),
            rng.choice(["GA", " ga", "SC"]),
            random_coordinate(0),
            random_coordinate(-64),
        )
        for code in range(500)
    ]
    expected_pairs = {
        (left[0], right[0])
        for left, right in combinations(cities, 2)
        if is_duplicate(left, right)
    }
    edges = (
        build_duplicate_city_edges(spark.createDataFrame(cities, TABLES["city"]))
        .filter("one <> other")
        .collect()
    )
    assert {tuple(sorted(edge)) for edge in edges} <= expected_pairs
    assert reference_connected_components(edges) == reference_connected_components(
        expected_pairs
    )
    assert len(reference_connected_components(expected_pairs)) > 10


def test_edge_count_is_linear_in_number_of_duplicate_cities(spark):
    duplicates_df = spark.createDataFrame(
        [(code, "Ax", "GA", 33.0, -84.0) for code in range(1000)], TABLES["city"]
    )
    edges = build_duplicate_city_edges(duplicates_df).collect()
    assert len(edges) <= 5 * 1000
    assert reference_connected_components(edges) == {frozenset(range(1000))}
