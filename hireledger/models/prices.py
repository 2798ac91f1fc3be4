"""Predict rental prices.

Duration, vehicle, location and season affect the price multiplicatively, so the model is log-linear; this also
keeps rare extreme amounts from dominating. A linear relationship between rentals also holds for their means,
so similar rentals are pre-aggregated and the regression is fitted on one weighted row per group.
Feature hashing of the categorical columns bounds the model size regardless of their cardinality.
"""

import math

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.geo import great_circle_km
from hireledger.functions.times import SECONDS_PER_DAY, date_to_epoch_seconds, utc_month
from hireledger.functions.values import null_to_zero, normalize_text
from hireledger.models.reporting import report_quality, require_examples
from hireledger.operators.skew import skewed_join
from hireledger.plans.dimensions import get_latest_vehicles, get_location_coordinates
from hireledger.plans.rentals import duration_seconds, filter_paid_trips
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse

NAME = "price_model"

_SECONDS_PER_YEAR = 365.25 * SECONDS_PER_DAY
_HASHED_FEATURES = {"vehicle_kind": 256, "pickup": 512}
# Log-scale predictions are clamped to this magnitude so that their exponential stays finite and positive.
_LOG_RANGE = 100.0


def _numeric_features() -> dict[str, Column]:
    days = F.col("days")
    log_distance = F.col("log_distance")
    season_angle = F.col("start") * (2 * math.pi / _SECONDS_PER_YEAR)
    # A one-way fee is independent of duration, so its share of the price is smaller for longer rentals.
    return {
        "log_days": F.log1p(days),
        "log_quarter_days": F.log1p(days * 4),
        "season_sine": F.sin(season_angle),
        "season_cosine": F.cos(season_angle),
        "one_way_per_day": F.col("one_way") / (1 + days),
        "log_distance": log_distance,
        "log_distance_per_day": log_distance / (1 + days),
    }


def build_price_examples(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build features for every paid trip, including trips with no matching vehicle or location."""
    # Fall back to the brand when the vehicle type is null.
    vehicle_kind = normalize_text(F.coalesce("vehicle_type", "brand")).alias(
        "vehicle_kind"
    )
    vehicle_lookup = get_latest_vehicles(vehicles, "vehicle_type", "brand").select(
        "vehicle_id", vehicle_kind
    )
    lookups = {
        "vehicle_id": vehicle_lookup,
        "pickup_location": get_location_coordinates(
            locations, "pickup_location", "origin"
        ),
        "dropoff_location": get_location_coordinates(
            locations, "dropoff_location", "destination"
        ),
    }
    trips = filter_paid_trips(rentals)
    for join_key, lookup in lookups.items():
        trips = skewed_join(trips, lookup, join_key, "left", keys_from=rentals)
    return trips.select(
        "rental_id",
        "start",
        "total_amount",
        "vehicle_kind",
        F.col("pickup_location").cast("string").alias("pickup"),
        (duration_seconds() / SECONDS_PER_DAY).alias("days"),
        null_to_zero(
            (F.col("pickup_location") != F.col("dropoff_location")).cast("int")
        ).alias("one_way"),
        F.log1p(null_to_zero(great_circle_km("origin", "destination")) / 100).alias(
            "log_distance"
        ),
    ).withColumns(_numeric_features())


def _assemble_features(rows: DataFrame) -> DataFrame:
    for name, size in _HASHED_FEATURES.items():
        rows = FeatureHasher(
            inputCols=[name], outputCol=f"hashed_{name}", numFeatures=size
        ).transform(rows)
    input_cols = [
        *_numeric_features(),
        *(f"hashed_{name}" for name in _HASHED_FEATURES),
    ]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(rows)


def fit_price_model(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit weighted least squares on trip means grouped by vehicle, pickup, month, duration and distance.

    Each group is weighted by the square root of its trip count, so a heavily duplicated rental cannot distort the fit.
    """
    keys = [
        *_HASHED_FEATURES,
        "one_way",
        utc_month("start"),
        F.floor("log_quarter_days"),
        F.floor("log_distance"),
    ]
    aggregations = {name: F.avg(name) for name in _numeric_features()}
    aggregations |= {
        "log_amount": F.avg(F.log("total_amount")),
        "weight": F.sqrt(F.count("*")),
    }
    group_means = examples.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    training = require_examples(
        stage(group_means.select(*_HASHED_FEATURES, *aggregations)), NAME
    )
    regression = GeneralizedLinearRegression(
        labelCol="log_amount", weightCol="weight", regParam=1e-4
    )
    return regression.fit(_assemble_features(training))


def _select_predictions(examples: DataFrame, log_amount: Column) -> DataFrame:
    clamped = F.greatest(F.least(log_amount, F.lit(_LOG_RANGE)), F.lit(-_LOG_RANGE))
    start_time = F.timestamp_seconds("start").alias("start_time")
    return examples.select(
        "rental_id",
        start_time,
        "total_amount",
        F.exp(clamped).alias("predicted_amount"),
    )


def predict_prices(
    model: GeneralizedLinearRegressionModel, examples: DataFrame
) -> DataFrame:
    return _select_predictions(
        model.transform(_assemble_features(examples)), F.col("prediction")
    )


def train_and_predict_prices(
    rentals: DataFrame,
    vehicles: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    cutoff: str,
) -> DataFrame:
    """Train on rentals that start before `cutoff`, save the model, and predict prices for the rest."""
    examples = build_price_examples(rentals, vehicles, locations)
    if filter_paid_trips(rentals).isEmpty():
        return _select_predictions(examples, F.lit(0.0))
    is_training = F.col("start") < date_to_epoch_seconds(cutoff)
    warehouse.replace(NAME, fit_price_model(examples.filter(is_training)).save)
    model = GeneralizedLinearRegressionModel.load(warehouse.path(NAME))
    predictions = warehouse.save(
        "predicted_prices", predict_prices(model, examples.filter(~is_training))
    )

    relative_error = F.abs(F.col("predicted_amount") / F.col("total_amount") - 1)
    metrics = predictions.agg(
        F.count("*").alias("rentals"),
        F.percentile_approx(relative_error, 0.5, 1_000).alias("median_relative_error"),
    )
    report_quality(warehouse, NAME, metrics)
    return predictions
