"""Tests for the graph operators against brute-force results, in both single-task and distributed execution."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from hireledger.graphs.communities import detect_communities
from hireledger.graphs.components import connected_components
from hireledger.graphs.propagation import find_shortest_paths, compute_pagerank
from hireledger.graphs.transport import find_min_cost_transfers
from hireledger.operators.rows import create_literal_df
from hireledger.session import (
    EDGES_PER_TASK,
    LINKS_PER_TASK,
    LOCATIONS_PER_TASK,
    configured,
)
from hireledger.sources.feeds import BIGINT, DOUBLE, TEXT, build_schema
from tests import brute_force
from tests.comparison import assert_same_rows, to_sorted_rows


@pytest.fixture(params=[EDGES_PER_TASK.default, 25], ids=["one task", "split"])
def any_task_size(spark, request):
    with configured(
        spark, {EDGES_PER_TASK.key: request.param, LINKS_PER_TASK.key: request.param}
    ):
        yield


def random_edges(num_nodes, max_edges):
    rng = random.Random(num_nodes)
    return {
        (rng.randrange(num_nodes - 2), rng.randrange(1, num_nodes)): rng.randint(1, 4)
        for _ in range(max_edges)
    }


def test_pagerank_handles_dangling_nodes_and_self_loops(spark, any_task_size):
    flows = random_edges(12, 45)
    out_weights = Counter()
    for (source, _), count in flows.items():
        out_weights[source] += count
    edges = [
        (src, dst, count / out_weights[src]) for (src, dst), count in flows.items()
    ]
    edges_df = create_literal_df(
        spark, edges, build_schema(src=BIGINT, dst=BIGINT, weight=DOUBLE)
    )
    ranks = dict(to_sorted_rows(compute_pagerank(edges_df, follow=0.4, tolerance=1e-6)))
    assert ranks == pytest.approx(
        brute_force.stationary_distribution(flows, 0.4), abs=1e-6
    )


def test_shortest_paths_break_ties_by_hop_count_and_omit_unreachable_nodes(
    spark, any_task_size
):
    costs = random_edges(20, 45) | {
        (0, 30): 2,
        (30, 31): 2,
        (0, 31): 4,
        (40, 0): 1,
        (41, 42): 1,
    }
    edges = [(*edge, cost) for edge, cost in costs.items()]
    paths_df = find_shortest_paths(
        create_literal_df(
            spark, edges, build_schema(src=BIGINT, dst=BIGINT, weight=BIGINT)
        ),
        0,
    )
    assert_same_rows(
        paths_df,
        [(node, *best) for node, best in brute_force.shortest_paths(costs, 0).items()],
    )


def test_connected_components_of_long_chains_stars_and_pairs(spark, any_task_size):
    shuffled = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(f"sorted{n:03}" for n in range(100)),
        *pairwise(f"mixed{n}" for n in shuffled),
        *(("star", f"ray{n}") for n in range(40)),
        ("￮", "𠮷"),
        ("𠮷", "￮"),
    ]
    edges_df = create_literal_df(
        spark, [*edges, ("alone", "alone")], build_schema(a=TEXT, b=TEXT)
    )
    labels = dict(to_sorted_rows(connected_components(edges_df)))
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert labels.keys() == expected.keys()
    assert (
        len({(labels[node], expected[node]) for node in labels})
        == len(set(labels.values()))
        == 4
    )


def test_community_detection_finds_cliques_regardless_of_row_order(spark):
    cliques = [range(start, start + 6) for start in range(0, 24, 6)]
    edges = [(a, b, 9) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(node, (node + 7) % 24, 1) for node in range(0, 24, 3)]
    schema = build_schema(a=BIGINT, b=BIGINT, weight=BIGINT)
    labels, labels_from_reversed = (
        dict(to_sorted_rows(detect_communities(create_literal_df(spark, rows, schema))))
        for rows in (edges, edges[::-1])
    )
    assert labels == labels_from_reversed
    assert (
        len({(label, node // 6) for node, label in labels.items()})
        == len(set(labels.values()))
        == 4
    )


@pytest.fixture(scope="module")
def sites(spark):
    rng = random.Random(8)
    coordinates = {
        site: (float(rng.randint(30, 45)), float(rng.randint(-110, -90)))
        for site in range(40)
    }
    surplus = {site: rng.randint(-30, 30) for site in range(1, 40)}
    surplus[0] = -sum(surplus.values())
    rows = [(site, *coordinates[site], units) for site, units in surplus.items()]
    sites_df = create_literal_df(
        spark,
        rows,
        build_schema(site=BIGINT, latitude=DOUBLE, longitude=DOUBLE, surplus=BIGINT),
    )
    return (
        sites_df,
        coordinates,
        {site: units for site, units in surplus.items() if units},
    )


def test_transfers_balance_every_site_with_minimum_distance(sites):
    sites_df, coordinates, surplus = sites
    transfers = to_sorted_rows(find_min_cost_transfers(sites_df))
    assert brute_force.compute_net_outflows(transfers) == surplus
    assert not brute_force.has_negative_cycle(transfers, coordinates)


def test_transfers_are_independent_of_locations_per_task(spark, sites):
    sites_df, _, _ = sites
    with configured(spark, {LOCATIONS_PER_TASK.key: 5}):
        transfers = to_sorted_rows(find_min_cost_transfers(sites_df))
    assert transfers == to_sorted_rows(find_min_cost_transfers(sites_df))


def test_empty_graphs_produce_no_communities_or_transfers(spark, sites):
    assert (
        detect_communities(
            create_literal_df(
                spark, [], build_schema(a=BIGINT, b=BIGINT, weight=BIGINT)
            )
        ).collect()
        == []
    )
    assert find_min_cost_transfers(sites[0].limit(0)).collect() == []
