"""Predict a vehicle's type from its brand and daily rate.

The model is naive Bayes, with brand frequencies per type and a Gaussian per type for the log daily rate.
Its sufficient statistics are sums, so each vehicle's own contribution is subtracted before it is scored
(leave-one-out). A recorded type is therefore checked by a model that was not trained on it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import (
    empty_to_null,
    has,
    null_to_zero,
    normalize_text,
    sum_or_zero,
)
from hireledger.models.reporting import report_quality
from hireledger.operators.skew import skewed_join
from hireledger.plans.rentals import daily_rate, filter_paid_trips
from hireledger.session import run_concurrently, get_shuffle_partitions
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse

NAME = "proposed_vehicle_types"

_UNSEEN_BRAND_WEIGHT = 0.1
_MIN_VARIANCE = 1e-3
# Cap on the squared z-score: more extreme rates do not lower a type's likelihood any further.
_MAX_SQUARED_Z_SCORE = 100.0


def build_vehicle_features(vehicles: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return each vehicle's normalized `recorded_type` and `brand`, and its mean `log_rate` if it has paid trips."""
    normalized = {
        name: F.min(empty_to_null(normalize_text(name)))
        for name in ("vehicle_type", "brand")
    }
    attributes = (
        vehicles.filter(has("vehicle_id"))
        .groupBy("vehicle_id")
        .agg(
            normalized["vehicle_type"].alias("recorded_type"),
            normalized["brand"].alias("brand"),
        )
        .fillna({"brand": ""})
    )
    rates = (
        filter_paid_trips(rentals)
        .groupBy("vehicle_id")
        .agg(F.avg(F.log(daily_rate())).alias("log_rate"))
    )
    return attributes.join(rates, "vehicle_id", "left")


def _leave_one_out_stats(sums: Column) -> Column:
    """Compute `type` statistics excluding this vehicle. `rarity` is the negated count, so common types sort first."""
    is_own_type = _is_recorded_type()
    own_rate = is_own_type * null_to_zero("log_rate")
    rate_count = sums.rated - is_own_type * has("log_rate").cast("int")
    rate_sum = sums.rates - own_rate
    mean = F.try_divide(rate_sum, rate_count)
    return F.struct(
        (is_own_type - sums.vehicles).alias("rarity"),
        rate_count.alias("rated"),
        mean.alias("mean"),
        null_to_zero(sums.squares - own_rate * own_rate - mean * rate_sum).alias(
            "scatter"
        ),
    )


def _is_recorded_type() -> Column:
    return F.col("type").eqNullSafe(F.col("recorded_type")).cast("int")


def _rate_likelihood(stats: Column) -> Column:
    z_squared = F.least(
        (F.col("log_rate") - stats.mean) ** 2 / F.col("variance"),
        F.lit(_MAX_SQUARED_Z_SCORE),
    )
    return F.when(
        stats.rarity < 0, F.when(has("log_rate"), F.exp(-z_squared / 2)).otherwise(1.0)
    ).otherwise(0.0)


def _aggregate_type_sums(labelled: DataFrame) -> DataFrame:
    rate = F.col("log_rate")
    sums = F.struct(
        F.count("*").alias("vehicles"),
        F.count(rate).alias("rated"),
        sum_or_zero(rate).alias("rates"),
        sum_or_zero(rate * rate).alias("squares"),
    )
    return labelled.groupBy("type").agg(sums.alias("sums"))


def _with_pooled_variance(features: DataFrame, type_sums: DataFrame) -> DataFrame:
    """Add the pooled within-type `variance` of log rates, excluding the vehicle itself."""
    sums = F.col("sums")
    loo_stats = _leave_one_out_stats(F.col("sums"))
    sse = null_to_zero(sums.squares - F.try_divide(sums.rates, sums.rated) * sums.rates)
    total_sse, total_count = type_sums.agg(
        sum_or_zero(sse), sum_or_zero(sums.rated)
    ).first()
    variance = F.try_divide(
        total_sse - null_to_zero(sse - loo_stats.scatter),
        total_count - null_to_zero(sums.rated - loo_stats.rated),
    )
    vehicles = skewed_join(
        features.withColumn("type", F.col("recorded_type")), type_sums, "type", "left"
    )
    return vehicles.select(
        *features.columns, F.greatest(variance, F.lit(_MIN_VARIANCE)).alias("variance")
    )


def predict_types(features: DataFrame) -> DataFrame:
    """Return each vehicle's most likely type among all recorded types, with its probability.

    A type's score is its rate likelihood times the smoothed count of other vehicles of that type and brand. The
    smoothing term comes from a cross join with all types, and the count term from a join on brand. Types are free
    text and may have high cardinality, so the pairs are partitioned by vehicle and no row holds an array of types.

    If only one vehicle has a recorded type, it is assigned that type with probability 0. If none has one,
    the predicted type is null.
    """
    labelled = features.filter(has("recorded_type")).withColumnRenamed(
        "recorded_type", "type"
    )
    type_sums = stage(_aggregate_type_sums(labelled))
    brand_counts = stage(
        skewed_join(labelled.groupBy("brand", "type").count(), type_sums, "type")
    )
    vehicles = _with_pooled_variance(features, type_sums).repartition(
        get_shuffle_partitions(features.sparkSession), "vehicle_id"
    )

    stats = _leave_one_out_stats(F.col("sums"))
    base_score = _UNSEEN_BRAND_WEIGHT * _rate_likelihood(stats)
    brand_score = (F.col("count") - _is_recorded_type()) * _rate_likelihood(stats)

    def score_pairs(pairs: DataFrame, score: Column, contribution: Column) -> DataFrame:
        sort_key = F.when(
            has("type"),
            F.struct((-score).alias("loss"), stats.rarity.alias("rarity"), "type"),
        )
        return pairs.select(
            "vehicle_id",
            "recorded_type",
            sort_key.alias("rank"),
            contribution.alias("added"),
        )

    brand_pairs = skewed_join(
        vehicles, brand_counts, "brand", "left", keys_from=features
    )
    return (
        score_pairs(vehicles.crossJoin(type_sums), base_score, base_score)
        .union(score_pairs(brand_pairs, base_score + brand_score, brand_score))
        .groupBy("vehicle_id", "recorded_type")
        .agg(F.min("rank").alias("best"), F.sum("added").alias("total"))
        .select(
            "vehicle_id",
            "recorded_type",
            F.col("best.type").alias("predicted_type"),
            null_to_zero(F.try_divide(F.abs("best.loss"), "total")).alias("confidence"),
        )
    )


def impute_vehicle_types(
    vehicles: DataFrame, rentals: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Predict every vehicle's type, save the predictions for unlabelled vehicles, and report accuracy on the rest."""
    predictions = stage(predict_types(stage(build_vehicle_features(vehicles, rentals))))
    is_correct = (F.col("predicted_type") == F.col("recorded_type")).cast("int")
    metrics = predictions.agg(
        F.count("recorded_type").alias("typed_vehicles"),
        F.avg(is_correct).alias("accuracy"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(
            NAME, predictions.filter(~has("recorded_type")).drop("recorded_type")
        ),
        lambda: report_quality(warehouse, NAME, metrics),
    )
    return predictions
