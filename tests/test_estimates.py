"""Tests for sketch estimates and stratified sampling against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from hireledger.operators.rows import create_literal_df
from hireledger.plans.sql import PARSED_RENTALS
from hireledger.quality.queries import inspection_sample
from hireledger.quality.sampling import stratified_sample
from hireledger.reports import queries
from hireledger.session import configured
from hireledger.sources.feeds import BIGINT, build_schema
from tests.comparison import query_duckdb_rows, query_duckdb_table, to_sorted_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write synthetic rentals with enough distinct users and amounts to force every sketch into estimation mode."""
    output_dir = tmp_path_factory.mktemp("crowded")
    duckdb.execute(
        f"""
        COPY (SELECT 'u' || CASE WHEN n % 5 = 0 THEN -floor(sqrt(hash(n) % 40000)) ELSE hash(n) % 150000 END
                         AS user_id,
                     'v' || hash(n, 1) % 90000 AS vehicle_id, '2023-0' || (1 + n % 2) || '-01' AS rental_start_time,
                     NULL::VARCHAR AS rental_end_time, n % 3 AS pickup_location, n % 7 AS dropoff_location,
                     (n / 7)::FLOAT AS total_amount
              FROM range(300000) rows(n))
        TO '{output_dir}/rental_transactions.parquet' (ROW_GROUP_SIZE 30000);
        COPY (SELECT n AS location_id, 'S' || n AS state FROM range(3) rows(n)) TO '{output_dir}/locations.parquet'"""
    )
    return str(output_dir)


@pytest.fixture(params=["sample", "awkward", "crowded"])
def tables(spark, request):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        yield request.getfixturevalue(f"{request.param}_dir")


def test_unique_renters_are_within_five_percent_at_every_cube_level(spark, tables):
    exact_rows = query_duckdb_rows(
        tables,
        f"""SELECT pickup_location, date_trunc('month', started)::DATE AS month, count(*),
                   count(DISTINCT user_id), count(DISTINCT vehicle_id)
            FROM {PARSED_RENTALS} WHERE pickup_location IS NOT NULL AND started IS NOT NULL
            GROUP BY CUBE (pickup_location, month)""",
    )
    for actual, expected in zip(
        to_sorted_rows(queries.approx_unique_renters(spark, tables)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    exact_table = query_duckdb_table(
        tables,
        """SELECT pickup_location, list(total_amount ORDER BY total_amount) FROM rental_transactions
           WHERE pickup_location IS NOT NULL AND isfinite(total_amount) GROUP BY ROLLUP (pickup_location)""",
    )
    amounts = dict(zip(*exact_table.to_pydict().values(), strict=True))
    rows = to_sorted_rows(queries.approx_amount_quantiles(spark, tables))
    assert {row[:2] for row in rows} == {
        (location, len(values)) for location, values in amounts.items()
    }
    for location, size, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts[location], estimate) + 1
            max_rank = bisect_right(amounts[location], estimate)
            tolerance = 0.002 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * size <= max_rank + tolerance
            )


def test_heavy_hitters_have_no_false_negatives_and_bounded_overcount(spark, tables):
    exact_rows = query_duckdb_rows(
        tables,
        """SELECT dimension, item, count(*) AS n, (sum(n) OVER (PARTITION BY dimension))::BIGINT AS total
           FROM (SELECT unnest(['user', 'vehicle', 'route']) AS dimension,
                        unnest([user_id, vehicle_id, pickup_location || '>' || dropoff_location]) AS item
                 FROM rental_transactions)
           WHERE item IS NOT NULL GROUP BY dimension, item QUALIFY n * 2000 >= total""",
    )
    allowed = {(dimension, item): counts for dimension, item, *counts in exact_rows}
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_rows(queries.approx_heavy_hitters(spark, tables))
    }
    assert (
        {item for item, (n, total) in allowed.items() if n * 1000 >= total}
        <= actual.keys()
        <= allowed.keys()
    )
    for item, (estimate, total) in actual.items():
        assert (
            total == allowed[item][1]
            and 0 <= estimate - allowed[item][0] <= 0.0005 * total
        )


def test_renter_overlap_is_within_tolerance_for_every_state_pair(spark, tables):
    exact_table = query_duckdb_table(
        tables,
        """SELECT state, list(DISTINCT user_id) FROM rental_transactions
           JOIN (SELECT location_id, min(state) AS state FROM locations GROUP BY location_id)
             ON location_id = pickup_location
           WHERE state IS NOT NULL AND user_id IS NOT NULL GROUP BY state""",
    )
    users_by_state = {
        state: set(ids)
        for state, ids in zip(*exact_table.to_pydict().values(), strict=True)
    }
    rows = to_sorted_rows(queries.approx_renter_overlap(spark, tables))
    assert sorted(row[:2] for row in rows) == list(
        combinations(sorted(users_by_state), 2)
    )
    for a, b, union_size, intersection_size in rows:
        expected = len(users_by_state[a] | users_by_state[b]), len(
            users_by_state[a] & users_by_state[b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            expected, abs=max(2, 0.05 * expected[0])
        )
        assert 0 <= intersection_size <= union_size


def test_inspection_sample_takes_up_to_twenty_distinct_rentals_per_pickup_location(
    spark, data_dir
):
    def to_comparison_key(row):
        return repr((*row[:7], None if row[7] is None else row[7] + 0.0))

    strata = defaultdict(set)
    for row in query_duckdb_rows(data_dir, "FROM rental_transactions"):
        strata[row[5]].add(to_comparison_key(row))
    rows = to_sorted_rows(inspection_sample(spark, data_dir))
    assert Counter(row[5] for row in rows) == {
        location: min(20, len(stratum)) for location, stratum in strata.items()
    }
    assert len(set(map(to_comparison_key, rows))) == len(rows)
    assert all(
        to_comparison_key(row) in strata[row[5]] and row[8] == len(strata[row[5]])
        for row in rows
    )


def test_sample_is_uniform_and_depends_on_seed_but_not_row_order_or_duplicates(spark):
    rows = [(stratum, value) for stratum in range(100) for value in range(100)]
    rows_with_duplicates = rows + [row for row in rows if row[1] < 10] * 5
    random.Random(0).shuffle(rows_with_duplicates)

    def draw_sample(rows, seed):
        df = create_literal_df(spark, rows, build_schema(stratum=BIGINT, value=BIGINT))
        return to_sorted_rows(stratified_sample(df, "stratum", 20, seed))

    sample = draw_sample(rows, seed=1)
    assert (
        sample == draw_sample(rows_with_duplicates, seed=1) != draw_sample(rows, seed=2)
    )
    assert all(
        150 < count < 250
        for count in Counter(value // 10 for _, value, _ in sample).values()
    )
