"""Backfill the overall statistics for dates before the first daily run."""

from pyspark.sql import DataFrame

from hireledger.plans.user_figures import compute_statistics_by_month_end
from hireledger.storage.published import OVERALL_STATISTICS
from hireledger.storage.warehouse import Warehouse


def backfill_statistics(
    rentals: DataFrame, users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish the statistics as of each past month-end and return the table's full history.

    Only those run dates are overwritten, so the backfill is idempotent and other daily runs are unaffected.
    """
    statistics = compute_statistics_by_month_end(rentals, users)
    warehouse.publish_dates(
        OVERALL_STATISTICS, statistics.select(OVERALL_STATISTICS.schema.names)
    )
    return warehouse.history(OVERALL_STATISTICS).select(statistics.columns)
