"""Named queries that train on a data directory. Models, results and quality reports are written under `output`."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.models.demand import publish_forecast
from hireledger.models.prices import train_and_predict_prices
from hireledger.models.recommendations import recommend_locations
from hireledger.models.returning_users import predict_returning_users
from hireledger.models.segments import segment_users
from hireledger.models.vehicle_types import impute_vehicle_types
from hireledger.sources.feeds import LOCATIONS, RENTALS, VEHICLES
from hireledger.sources.tables import read_table, read_tables
from hireledger.storage.warehouse import Warehouse


def rental_price_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2023-11-01",
) -> DataFrame:
    """Train a price model on rentals before the cutoff and predict prices for later ones.

    Returns one row per paid trip from the cutoff on, with its actual and predicted amount. Saves `price_model`,
    `predicted_prices` and the median error in `price_model_quality`.
    """
    rentals, vehicles, locations = read_tables(
        spark, data_dir, RENTALS, VEHICLES, LOCATIONS
    )
    return train_and_predict_prices(
        rentals, vehicles, locations, Warehouse.at(spark, output), cutoff
    )


def user_return_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2023-10-01",
) -> DataFrame:
    """Predict which customers will rent again within 90 days of the cutoff.

    Returns one row per customer seen before the cutoff, with the predicted probability and actual outcome. Saves
    `return_model` and its area under the ROC curve in `return_model_quality`.
    """
    return predict_returning_users(
        read_table(spark, data_dir, RENTALS), Warehouse.at(spark, output), cutoff
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2023-12-04",
) -> DataFrame:
    """Forecast each location's daily pickups for the four weeks from the cutoff.

    Returns one row per location and day, with forecast and actual pickups. Saves `demand_forecast`, and in
    `demand_forecast_quality` its error alongside that of a baseline that repeats the last week.
    """
    return publish_forecast(
        read_table(spark, data_dir, RENTALS), Warehouse.at(spark, output), cutoff
    )


def user_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by rental frequency, average amount and average duration.

    Returns one row per customer with a paid trip. Saves `segment_centres` and `segment_scaling`, which can be
    used to assign new customers to segments.
    """
    return segment_users(
        read_table(spark, data_dir, RENTALS), Warehouse.at(spark, output)
    )


def location_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2023-10-01",
) -> DataFrame:
    """Recommend to each customer five pickup locations that they have not used before the cutoff.

    Returns one row per customer and rank. Saves `location_recommendations`, and in
    `location_recommendations_quality` the hit rate alongside that of a popularity baseline.
    """
    return recommend_locations(
        read_table(spark, data_dir, RENTALS), Warehouse.at(spark, output), cutoff
    )


def vehicle_type_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict every vehicle's type to impute missing types and validate recorded ones.

    Returns one row per vehicle, with a leave-one-out prediction based on its brand and rates. Saves
    `proposed_vehicle_types` for vehicles with no recorded type, and the accuracy on the rest.
    """
    vehicles, rentals = read_tables(spark, data_dir, VEHICLES, RENTALS)
    return impute_vehicle_types(vehicles, rentals, Warehouse.at(spark, output))
