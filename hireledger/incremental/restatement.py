"""Restate previously reported revenue to reflect late and corrected deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import utc_month
from hireledger.functions.values import has, is_finite, sum_or_zero
from hireledger.incremental.deliveries import exported_rentals, get_latest_deliveries
from hireledger.operators.rows import union_all, count_row_occurrences
from hireledger.plans.rentals import filter_valid_start


def compute_revenue_restatement(rentals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Aggregate exported and current rental counts and revenue by pickup location and start month.

    A correction may move a rental to another location or month, or exclude it from the current totals.
    """
    delivery_counts = count_row_occurrences(
        deliveries.select("rental_id"), "deliveries"
    )
    exported = exported_rentals(rentals).join(delivery_counts, "rental_id", "left")
    versions = union_all(
        [
            exported.withColumns(
                {"exported": F.lit(True), "current": ~has("deliveries")}
            ),
            get_latest_deliveries(deliveries).withColumns(
                {"exported": F.lit(False), "current": F.lit(True)}
            ),
        ]
    )
    valid_versions = filter_valid_start(
        versions.filter(has("pickup_location") & is_finite("total_amount"))
    )
    return valid_versions.groupBy(
        "pickup_location", utc_month("start").alias("month")
    ).agg(
        F.count_if("exported").alias("exported_rentals"),
        sum_or_zero(F.when(F.col("exported"), F.col("total_amount"))).alias(
            "exported_revenue"
        ),
        F.count_if("current").alias("current_rentals"),
        sum_or_zero(F.when(F.col("current"), F.col("total_amount"))).alias(
            "current_revenue"
        ),
    )
