"""Named graph queries on accounts and locations, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.network import accounts, flows
from hireledger.sources.feeds import LOCATIONS, RENTALS, USERS
from hireledger.sources.tables import read_table, read_tables


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by email, phone or license, and report their spending.

    Returns one row per user id; an unlinked account forms its own group. Each group is identified by its lowest id.
    Identifiers are normalized before matching, and placeholder phone numbers are ignored.
    """
    return accounts.find_linked_accounts(*read_tables(spark, data_dir, USERS, RENTALS))


def fleet_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the steady-state distribution of vehicles across locations from the observed flows.

    Returns one row per location used by rentals, with its long-run share of the fleet. A share far above the
    location's share of pickups indicates idle vehicles.
    """
    return flows.compute_steady_state(read_table(spark, data_dir, RENTALS))


def relocation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest paths for relocating a vehicle from the busiest location using only one-way rentals.

    Returns one row per reachable location, with the minimum total time and the number of rentals on that path.
    Each leg is weighted by the median rental duration on its route.
    """
    return flows.find_relocation_paths(read_table(spark, data_dir, RENTALS))


def location_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of locations that mostly exchange vehicles with each other and could share a fleet.

    Returns one row per location with one-way rentals. Communities are based only on those flows and may cross
    state lines; each is identified by its lowest location id.
    """
    return flows.detect_location_communities(
        *read_tables(spark, data_dir, RENTALS, LOCATIONS)
    )


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short-distance transfers that correct the fleet imbalance caused by one-way rentals.

    Returns one row per transfer from a location with a surplus to one with a deficit. Together, the transfers
    rebalance every location that has coordinates.
    """
    return flows.build_rebalancing_plan(
        *read_tables(spark, data_dir, RENTALS, LOCATIONS)
    )
