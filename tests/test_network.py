"""Tests comparing the network queries with brute-force reference implementations on the same tables."""

import re
import string
from collections import Counter, defaultdict

import pytest

from hireledger.functions.sql import finite_or_null
from hireledger.network import queries
from hireledger.plans.sql import LOCATION_CITIES, LOCATION_COORDINATES, PARSED_RENTALS
from hireledger.session import EDGES_PER_TASK, LOCATIONS_PER_TASK, configured
from tests import brute_force
from tests.comparison import assert_same_rows, query_duckdb_rows, to_sorted_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_routes(data_dir, one_way=False):
    routes = query_duckdb_rows(
        data_dir, "SELECT pickup_location, dropoff_location FROM rental_transactions"
    )
    return Counter(
        (src, dst)
        for src, dst in routes
        if None not in (src, dst) and not (one_way and src == dst)
    )


def test_linked_accounts(spark, data_dir):
    users = query_duckdb_rows(
        data_dir,
        "SELECT user_id, email, phone_number, driver_license_number FROM users WHERE user_id NOT NULL",
    )
    users_by_identifier = defaultdict(list)
    for user, email, phone, license_number in users:
        digits = re.sub("[^0-9]", "", phone or "")
        users_by_identifier["phone", digits if digits.strip("0") else ""].append(user)
        users_by_identifier["email", (email or "").strip(" ").translate(LOWER)].append(
            user
        )
        users_by_identifier[
            "license", (license_number or "").strip(" ").translate(LOWER)
        ].append(user)
    edges = [
        (user_ids[0], user)
        for (_, value), user_ids in users_by_identifier.items()
        if value
        for user in user_ids
    ]
    component_by_user = brute_force.components({user[0] for user in users}, edges)

    sizes = Counter(component_by_user.values())
    spending = defaultdict(float)
    for user, amount in query_duckdb_rows(
        data_dir,
        f"SELECT user_id, {finite_or_null('total_amount')} FROM rental_transactions",
    ):
        spending[component_by_user.get(user)] += amount or 0
    expected = [
        (user, component_id, sizes[component_id], spending[component_id])
        for user, component_id in component_by_user.items()
    ]
    assert max(sizes.values()) > 2
    assert_same_rows(queries.linked_accounts(spark, data_dir), expected)


def test_fleet_steady_state(spark, data_dir):
    route_counts = count_routes(data_dir)
    pickup_counts = Counter(pickup for pickup, _ in route_counts.elements())
    shares = brute_force.stationary_distribution(route_counts, 0.85)
    expected = [
        (location, pickup_counts[location], share) for location, share in shares.items()
    ]
    assert_same_rows(queries.fleet_steady_state(spark, data_dir), expected)


def test_relocation_paths(spark, data_dir):
    edges = query_duckdb_rows(
        data_dir,
        f"""SELECT pickup_location, dropoff_location, quantile_disc(seconds, 0.5), count(*)
            FROM {PARSED_RENTALS} WHERE pickup_location <> dropoff_location AND seconds > 0 GROUP BY ALL""",
    )
    pickup_counts = Counter()
    for pickup, _, _, rental_count in edges:
        pickup_counts[pickup] += rental_count
    origin = min(
        pickup_counts, key=lambda location: (-pickup_counts[location], location)
    )
    paths = brute_force.shortest_paths(
        {(src, dst): median_seconds for src, dst, median_seconds, _ in edges}, origin
    )
    expected = [
        (location, origin, *shortest_path) for location, shortest_path in paths.items()
    ]
    assert_same_rows(queries.relocation_paths(spark, data_dir), expected)


def test_location_community_modularity_is_at_least_state_baseline(spark, data_dir):
    route_counts = count_routes(data_dir, one_way=True)
    degree = Counter(
        location for route in route_counts.elements() for location in route
    )
    city_lookup = {
        location: state_city
        for location, *state_city in query_duckdb_rows(
            data_dir, f"FROM {LOCATION_CITIES}"
        )
    }
    state_city = {
        location: city_lookup.get(location, (None, None)) for location in degree
    }

    rows = to_sorted_rows(queries.location_communities(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        [(location, *state_city[location], degree[location]) for location in degree],
    )
    community_by_location = {row[0]: row[4] for row in rows}
    assert all(
        community_by_location[label] == label <= location
        for location, label in community_by_location.items()
    )
    state_by_location = {location: state for location, (state, _) in state_city.items()}
    assert brute_force.modularity(
        route_counts, community_by_location
    ) >= brute_force.modularity(route_counts, state_by_location)


def test_fleet_rebalancing_plan_is_feasible_and_optimal(spark, data_dir):
    coordinates = {
        location: point
        for location, *point in query_duckdb_rows(
            data_dir, f"FROM {LOCATION_COORDINATES}"
        )
    }
    reverse_flows = [
        (dst, src, count)
        for (src, dst), count in count_routes(data_dir).items()
        if src in coordinates and dst in coordinates
    ]
    surplus = {
        location: net_flow
        for location, net_flow in brute_force.compute_net_outflows(
            reverse_flows
        ).items()
        if net_flow
    }

    rows = to_sorted_rows(queries.fleet_rebalancing_plan(spark, data_dir))
    plan = [row[:3] for row in rows]
    assert brute_force.compute_net_outflows(plan) == surplus
    for source, target, vehicle_count, distance in rows:
        assert surplus[source] > 0 > surplus[target] and vehicle_count > 0
        assert distance == pytest.approx(
            brute_force.distance_km(coordinates[source], coordinates[target]), abs=1e-6
        )
    assert not brute_force.has_negative_cycle(plan, coordinates)


@pytest.mark.parametrize(
    "query", [queries.location_communities, queries.fleet_rebalancing_plan]
)
def test_results_are_independent_of_task_size(spark, sample_dir, query):
    with configured(
        spark,
        {
            EDGES_PER_TASK.key: 500,
            LOCATIONS_PER_TASK.key: 100,
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        rows = to_sorted_rows(query(spark, sample_dir))
    assert_same_rows(query(spark, sample_dir), rows)
