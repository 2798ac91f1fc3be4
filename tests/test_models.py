"""Tests for model accuracy on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import functions as F

from hireledger.errors import NoTrainingDataError
from hireledger.functions.times import to_epoch_seconds, date_to_epoch_seconds
from hireledger.models import (
    demand,
    prices,
    queries,
    recommendations,
    returning_users,
    segments,
    vehicle_types,
)
from hireledger.operators.rows import create_literal_df
from hireledger.plans.sql import PARSED_RENTALS
from hireledger.sources.feeds import (
    DOUBLE,
    FEEDS,
    LOCATIONS,
    RENTALS,
    TEXT,
    VEHICLES,
    build_schema,
)
from hireledger.sources.tables import read_table, read_tables
from hireledger.storage.warehouse import Warehouse
from tests.awkward import write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb_rows,
    to_sorted_rows,
)


@pytest.fixture
def has_patterns(data_dir, sample_dir):
    """Return whether the dataset has a learnable signal; the edge-case tables are pure noise."""
    return data_dir == sample_dir


def read_quality_metrics(warehouse, model):
    return warehouse.spark.read.parquet(warehouse.path(f"{model.NAME}_quality")).first()


def starts_before(cutoff):
    return to_epoch_seconds("rental_start_time") < date_to_epoch_seconds(cutoff)


def test_price_model_predicts_holdout_rentals(spark, data_dir, has_patterns, warehouse):
    predictions_df = queries.rental_price_model(spark, data_dir, warehouse.root)
    assert_matches_sql(
        predictions_df.drop("predicted_amount"),
        data_dir,
        f"""SELECT rental_id, started AS start_time, total_amount FROM {PARSED_RENTALS}
            WHERE amount > 0 AND seconds > 0 AND started >= DATE '2023-11-01'""",
    )
    rows = to_sorted_rows(predictions_df)
    assert all(0 < row[3] < math.inf for row in rows)
    if has_patterns:
        median_relative_error = np.median(
            [abs(predicted / amount - 1) for _, _, amount, predicted in rows]
        )
        assert median_relative_error < 0.15
        assert read_quality_metrics(
            warehouse, prices
        ).median_relative_error == pytest.approx(median_relative_error, abs=0.005)
        assert GeneralizedLinearRegressionModel.load(
            warehouse.path(prices.NAME)
        ).coefficients.numNonzeros()


def test_price_model_does_not_leak_holdout_amounts(spark, awkward_dir):
    rentals, vehicles, locations = read_tables(
        spark, awkward_dir, RENTALS, VEHICLES, LOCATIONS
    )
    amount = F.col("total_amount")
    inflated_amount = F.when(starts_before("2023-11-01"), amount).otherwise(
        (amount * 8).cast("float")
    )
    original_predictions, inflated_predictions = (
        prices.train_and_predict_prices(
            df, vehicles, locations, Warehouse.at(spark), "2023-11-01"
        )
        for df in (rentals, rentals.withColumn("total_amount", inflated_amount))
    )
    assert_same_rows(
        original_predictions.drop("total_amount"),
        to_sorted_rows(inflated_predictions.drop("total_amount")),
    )


def with_bulk_import(rentals):
    """Append 50% more rows, all duplicates of one short, high-priced rental."""
    row = (
        "copy",
        "u",
        "v",
        "2023-06-01 10:00:00",
        "2023-06-01 10:00:05",
        101,
        101,
        9_000.0,
    )
    values = (
        F.lit(value).cast(field.dataType)
        for value, field in zip(row, RENTALS.schema, strict=True)
    )
    return rentals.union(
        rentals.sparkSession.range(rentals.count() // 2).select(*values)
    )


def test_price_model_is_robust_to_bulk_import(spark, sample_dir, warehouse):
    rentals, vehicles, locations = read_tables(
        spark, sample_dir, RENTALS, VEHICLES, LOCATIONS
    )
    prices.train_and_predict_prices(
        with_bulk_import(rentals), vehicles, locations, warehouse, "2023-11-01"
    )
    assert read_quality_metrics(warehouse, prices).median_relative_error < 0.15


def test_forecast_is_robust_to_bulk_import(spark, sample_dir, warehouse):
    demand.publish_forecast(
        with_bulk_import(read_table(spark, sample_dir, RENTALS)),
        warehouse,
        "2023-12-04",
    )
    metrics = read_quality_metrics(warehouse, demand)
    assert metrics.forecast_squared_error <= 0.8 * metrics.baseline_squared_error


def test_forecast_captures_weekly_seasonality(spark):
    days = [date(2023, 9, 4) + timedelta(offset) for offset in range(119)]
    start_dates = [
        str(day) for day in days for _ in range(100 if day.weekday() == 5 else 2)
    ]
    rentals = create_literal_df(
        spark,
        [(None, None, None, start, None, 1, 1, None) for start in start_dates],
        RENTALS.schema,
    )
    rows = to_sorted_rows(
        demand.forecast(rentals, "2023-12-04").drop("baseline_pickups")
    )
    assert sum(abs(forecast - actual) for _, _, actual, forecast in rows) <= 0.01 * sum(
        row[2] for row in rows
    )


@pytest.mark.parametrize("first_day", ["2023-07-13", "2023-09-30"])
def test_return_model_scores_all_users_when_history_is_shorter_than_horizon(
    spark, sample_dir, warehouse, first_day
):
    rentals = read_table(spark, sample_dir, RENTALS).where(~starts_before(first_day))
    users = returning_users.predict_returning_users(
        rentals, warehouse, "2023-10-01"
    ).toPandas()
    assert (
        len(users)
        == rentals.where(starts_before("2023-10-01"))
        .select("user_id")
        .dropna()
        .distinct()
        .count()
        > 0
    )
    assert users.return_probability.between(0, 1).all()


@pytest.mark.parametrize(
    ("starts", "chance"), [(["2023-01-01"], 0.0), (["2023-01-01", "2023-09-01"], 1.0)]
)
def test_return_model_handles_single_class_training_data(
    spark, warehouse, starts, chance
):
    rows = [
        (None, user, None, start, None, None, None, None)
        for user in "ab"
        for start in starts
    ]
    predictions_df = returning_users.predict_returning_users(
        create_literal_df(spark, rows, RENTALS.schema), warehouse, "2023-10-01"
    )
    assert_same_rows(
        predictions_df, [(user, len(starts), False, chance) for user in "ab"]
    )


def test_empty_training_set_raises_error(spark, awkward_dir):
    with pytest.raises(NoTrainingDataError):
        queries.rental_price_model(spark, awkward_dir, cutoff="1990-01-01")


def test_return_model_predicts_returning_users(
    spark, data_dir, has_patterns, warehouse
):
    predictions_df = queries.user_return_model(spark, data_dir, warehouse.root)
    assert_matches_sql(
        predictions_df.drop("return_probability"),
        data_dir,
        f"""SELECT user_id, count(*) FILTER (started < DATE '2023-10-01') AS past_rentals,
                   bool_or(started >= DATE '2023-10-01' AND started < DATE '2023-12-30') AS returned
            FROM {PARSED_RENTALS} WHERE user_id IS NOT NULL GROUP BY user_id HAVING past_rentals > 0""",
    )
    users = predictions_df.toPandas()
    assert users.return_probability.between(0, 1).all()
    if has_patterns:
        positive_ranks = users.return_probability.rank()[users.returned]
        auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
            len(users) - len(positive_ranks)
        )
        assert auc >= 0.75
        assert read_quality_metrics(
            warehouse, returning_users
        ).area_under_roc == pytest.approx(auc, abs=0.005)


def test_return_model_does_not_leak_holdout_rentals(spark, awkward_dir):
    rentals = read_table(spark, awkward_dir, RENTALS)
    with_holdout, without_holdout = (
        returning_users.predict_returning_users(
            df, Warehouse.at(spark), "2023-06-01", horizon_days=60
        )
        for df in (rentals, rentals.where(starts_before("2023-06-01")))
    )
    assert_same_rows(
        with_holdout.drop("returned"), to_sorted_rows(without_holdout.drop("returned"))
    )


def test_forecast_beats_seasonal_naive_baseline(
    spark, data_dir, has_patterns, warehouse
):
    cutoff = date(2023, 12, 4)
    pickup_rows = query_duckdb_rows(
        data_dir, f"SELECT pickup_location, started::DATE FROM {PARSED_RENTALS}"
    )
    pickup_counts = Counter(row for row in pickup_rows if None not in row)
    locations = {location for location, day in pickup_counts if day < cutoff}
    days = [cutoff + timedelta(offset) for offset in range(28)]

    rows = to_sorted_rows(queries.demand_forecast(spark, data_dir, warehouse.root))
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (location, day, pickup_counts[location, day])
            for location in locations
            for day in days
        ],
    )
    assert all(0 <= row[3] < math.inf for row in rows)
    forecast_sse = sum((forecast - actual) ** 2 for _, _, actual, forecast in rows)
    baseline_dates = {day: cutoff + timedelta(day.weekday() - 7) for day in days}
    baseline_sse = sum(
        (pickup_counts[location, baseline_dates[day]] - actual) ** 2
        for location, day, actual, _ in rows
    )
    metrics = read_quality_metrics(warehouse, demand)
    assert (
        metrics.forecast_squared_error,
        metrics.baseline_squared_error,
    ) == pytest.approx((forecast_sse, baseline_sse))
    assert forecast_sse <= 0.8 * baseline_sse or not has_patterns


def test_forecast_does_not_leak_holdout_rentals(spark, awkward_dir):
    rentals = read_table(spark, awkward_dir, RENTALS)
    with_holdout, without_holdout = (
        demand.forecast(df, "2023-12-04").drop("actual_pickups")
        for df in (rentals, rentals.where(starts_before("2023-12-04")))
    )
    assert_same_rows(with_holdout, to_sorted_rows(without_holdout))


def test_segments_are_compact_and_reproducible_from_saved_artifacts(
    spark, data_dir, warehouse
):
    segments_df = queries.user_segments(spark, data_dir, warehouse.root)
    assert_matches_sql(
        segments_df.drop("segment"),
        data_dir,
        f"""SELECT user_id, count(*) AS rentals, avg(amount) AS avg_amount, avg(seconds) / 3600 AS avg_hours
            FROM {PARSED_RENTALS} WHERE user_id IS NOT NULL AND amount > 0 AND seconds > 0 GROUP BY user_id""",
    )
    users = segments_df.toPandas()
    feature_cols = list(segments.USER_FEATURES)
    log_features = np.log1p(users[feature_cols])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(users.segment).transform(
        "mean"
    )
    assert set(users.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.45 * (scaled_features**2).sum().sum()

    scaling = (
        pd.read_parquet(warehouse.path("segment_scaling"))
        .set_index("habit")
        .loc[feature_cols]
    )
    centroids = (
        pd.read_parquet(warehouse.path("segment_centres"))
        .sort_values("segment")[feature_cols]
        .to_numpy()
    )
    rescaled_features = (
        (log_features - scaling.log_mean) / scaling.log_deviation
    ).to_numpy()
    assert (
        ((rescaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == users.segment
    ).all()


@pytest.mark.parametrize(
    ("amounts", "different"),
    [
        ([10.0, 10.01, 10.02, 10.03, 10.03, 9_000.0], 5),
        ([5.0, 5.0, 7.0], 2),
        ([0.1] * 7, 1),
    ],
    ids=["nearly equal", "two points", "one point"],
)
def test_segment_count_is_capped_by_distinct_points(
    spark, warehouse, amounts, different
):
    rows = [
        (None, f"u{i}", None, "2023-01-01", "2023-01-02", 1, 1, amount)
        for i, amount in enumerate(amounts)
    ]
    users = segments.segment_users(
        create_literal_df(spark, rows, RENTALS.schema), warehouse
    ).collect()
    assert {user.segment for user in users} == set(range(different))
    assert len({(user.avg_amount, user.segment) for user in users}) == different


def test_recommendations_exclude_visited_locations_and_beat_popularity_baseline(
    spark, data_dir, has_patterns, warehouse
):
    train_locations = defaultdict(set)
    holdout_locations = defaultdict(set)
    visits_sql = f"SELECT user_id, pickup_location, started < DATE '2023-10-01' FROM {PARSED_RENTALS}"
    for user, location, is_train in (
        row for row in query_duckdb_rows(data_dir, visits_sql) if None not in row
    ):
        (train_locations if is_train else holdout_locations)[user].add(location)
    user_counts = Counter(
        location for locations in train_locations.values() for location in locations
    )
    popular_locations = sorted(
        user_counts, key=lambda location: (-user_counts[location], location)
    )

    recommended = defaultdict(dict)
    for user, rank, location in to_sorted_rows(
        queries.location_recommendations(spark, data_dir, warehouse.root)
    ):
        recommended[user][location] = rank
    assert recommended.keys() <= train_locations.keys()
    num_evaluated = hits = baseline_hits = 0
    for user, locations in train_locations.items():
        candidates = [
            location for location in popular_locations if location not in locations
        ]
        assert list(recommended[user].values()) == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert recommended[user].keys() <= set(candidates)
        num_evaluated += not holdout_locations[user].isdisjoint(candidates)
        hits += not holdout_locations[user].isdisjoint(recommended[user])
        baseline_hits += not holdout_locations[user].isdisjoint(candidates[:5])
    metrics = read_quality_metrics(warehouse, recommendations)
    assert tuple(metrics) == pytest.approx(
        (num_evaluated, hits / num_evaluated, baseline_hits / num_evaluated)
    )
    assert hits >= 1.2 * baseline_hits or not has_patterns


def test_recommendations_do_not_leak_holdout_rentals(spark, awkward_dir):
    rentals = read_table(spark, awkward_dir, RENTALS)
    with_holdout, without_holdout = (
        recommendations.recommend_locations(df, Warehouse.at(spark), "2023-03-01")
        for df in (rentals, rentals.where(starts_before("2023-03-01")))
    )
    assert_same_rows(with_holdout, to_sorted_rows(without_holdout))


def test_vehicle_type_imputation(spark, data_dir, has_patterns, warehouse):
    predictions_df = queries.vehicle_type_imputation(spark, data_dir, warehouse.root)
    assert_matches_sql(
        predictions_df.select("vehicle_id", "recorded_type"),
        data_dir,
        """SELECT vehicle_id, min(nullif(lower(trim(vehicle_type)), '')) AS recorded_type FROM vehicles
           WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id""",
    )
    vehicles = predictions_df.toPandas()
    labelled = vehicles.dropna(subset="recorded_type")
    assert (
        vehicles.predicted_type.isin(labelled.recorded_type).all()
        and vehicles.confidence.between(0, 1).all()
    )
    accuracy = (labelled.predicted_type == labelled.recorded_type).mean()
    assert read_quality_metrics(warehouse, vehicle_types).accuracy == pytest.approx(
        accuracy
    )
    assert accuracy >= 0.85 or not has_patterns
    assert spark.read.parquet(warehouse.path(vehicle_types.NAME)).count() == len(
        vehicles
    ) - len(labelled)


@pytest.mark.parametrize(
    ("recorded", "predicted"),
    [
        (["suv", "van", None], ["van", "suv", "suv"]),
        (["suv", None], ["suv", "suv"]),
        ([None], [None]),
    ],
    ids=["two typed", "one typed", "none typed"],
)
def test_small_fleet_gets_predictions_if_any_vehicle_is_labelled(
    spark, recorded, predicted
):
    rows = [
        (f"v{i}", vehicle_type, "", None) for i, vehicle_type in enumerate(recorded)
    ]
    features_df = create_literal_df(
        spark,
        rows,
        build_schema(vehicle_id=TEXT, recorded_type=TEXT, brand=TEXT, log_rate=DOUBLE),
    )
    assert [
        row[2] for row in to_sorted_rows(vehicle_types.predict_types(features_df))
    ] == predicted


def test_rare_vehicle_type_is_predicted_from_brand_or_rate(spark):
    rows = [(f"v{i}", f"type{i % 120}", "common", 3.0) for i in range(360)]
    rows += [("rare1", "hearse", "niche", 6.0), ("rare2", "hearse", "niche", 6.0)]
    rows += [("by brand", None, "niche", None), ("by rate", None, "unseen", 6.0)]
    features_df = create_literal_df(
        spark,
        rows,
        build_schema(vehicle_id=TEXT, recorded_type=TEXT, brand=TEXT, log_rate=DOUBLE),
    )
    imputed_df = (
        vehicle_types.predict_types(features_df)
        .where("recorded_type is null")
        .drop("recorded_type")
    )
    assert_same_rows(
        imputed_df,
        [("by brand", "hearse", 2.1 / (2 + 121 * 0.1)), ("by rate", "hearse", 1.0)],
    )


def test_vehicle_type_prediction_does_not_leak_own_label(spark, awkward_dir):
    vehicles, rentals = read_tables(spark, awkward_dir, VEHICLES, RENTALS)
    is_target = F.col("vehicle_id") == "v1"
    relabelled = vehicles.withColumn(
        "vehicle_type", F.when(is_target, "tank").otherwise(F.col("vehicle_type"))
    )
    original_predictions, relabelled_predictions = (
        vehicle_types.predict_types(
            vehicle_types.build_vehicle_features(df, rentals)
        ).drop("recorded_type")
        for df in (vehicles, relabelled)
    )
    assert_same_rows(
        original_predictions.where(is_target),
        to_sorted_rows(relabelled_predictions.where(is_target)),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.rental_price_model,
        queries.user_return_model,
        queries.user_segments,
        queries.demand_forecast,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_empty_results(spark, tmp_path, query):
    assert (
        query(spark, write_tables(tmp_path, [(feed, []) for feed in FEEDS])).collect()
        == []
    )
