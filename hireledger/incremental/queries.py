"""Named queries that process a data directory's deliveries. Reusing an `output` resumes from its saved state."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.incremental import changes, restatement
from hireledger.incremental.current_rentals import CurrentRentals
from hireledger.incremental.delays import compute_reporting_delays
from hireledger.incremental.deliveries import DAYS_PER_BATCH
from hireledger.incremental.replay import replay_dead_letters
from hireledger.incremental.user_totals import UserTotals
from hireledger.sources.feeds import DELIVERIES, RENTALS
from hireledger.sources.tables import read_table, read_tables
from hireledger.storage.warehouse import Warehouse


def upsert_rental_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Upsert new, late and corrected rentals in batches into a table with one row per rental.

    The `current_rentals` table is initialized from the export. The latest delivery, identified by
    `delivery_id`, replaces a rental's whole row. Rows without a `rental_id` are quarantined.
    """
    table = CurrentRentals(Warehouse.at(spark, output))
    table.start_from(read_table(spark, data_dir, RENTALS))
    table.merge(read_table(spark, data_dir, DELIVERIES), days_per_batch)
    return table.read()


def incremental_user_spending(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days_per_batch: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Update per-user totals incrementally, retracting the previous contribution of each corrected rental.

    Only a rental's latest delivery is included, and only if it has a user, a vehicle and a finite amount.
    Amounts are summed in whole cents, so the totals do not depend on batch boundaries.
    """
    totals = UserTotals(Warehouse.at(spark, output))
    totals.catch_up(read_table(spark, data_dir, DELIVERIES), days_per_batch)
    return totals.read()


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair incomplete rentals from later complete deliveries and report which remain unresolved.

    Returns one row per `rental_id` with an incomplete exported row, along with the delivery that repairs it,
    if any. Writes repairs to `repaired_rentals` and unresolved rows to the dead-letter output.
    """
    rentals, deliveries = read_tables(spark, data_dir, RENTALS, DELIVERIES)
    return replay_dead_letters(rentals, deliveries, Warehouse.at(spark, output))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per pickup location before and after late and corrected deliveries.

    Each `rental_id` is counted once on each side: using its exported row before, and its latest version after.
    A correction can therefore move it to another month or location.
    """
    return restatement.compute_revenue_restatement(
        *read_tables(spark, data_dir, RENTALS, DELIVERIES)
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay until each location's returns are first reported, to help decide when to close a period.

    Returns one row per dropoff location, counting the returns reported within an hour, a day, a week and 30 days.
    """
    return compute_reporting_delays(read_table(spark, data_dir, DELIVERIES))


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as a new, resent, completed or corrected rental.

    Each row lists the changed columns and the change in amount, so a restated metric can be traced to the
    deliveries that changed it.
    """
    return changes.classify_delivery_changes(
        *read_tables(spark, data_dir, RENTALS, DELIVERIES)
    )
