"""Named queries that publish tables from a data directory and return results from the published output.

Output is written under `output`, which defaults to a new directory in the session's shared checkpoint directory.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from hireledger.jobs import analyst
from hireledger.jobs.backfill import backfill_statistics
from hireledger.jobs.consolidation import consolidate_rentals
from hireledger.jobs.fleet_job import publish_fleet_tables
from hireledger.jobs.release import JobOptions
from hireledger.jobs.user_job import publish_user_tables
from hireledger.operators.rows import create_literal_df
from hireledger.plans import enrichment, fleet_figures, user_figures
from hireledger.plans.queries import location_performance, user_transaction_summary
from hireledger.quality import published_checks
from hireledger.session import run_concurrently
from hireledger.sources.feeds import (
    DELIVERIES,
    LOCATIONS,
    RENTALS,
    UPLOADS,
    USERS,
    VEHICLES,
)
from hireledger.sources.tables import DEFAULT_RUN_DATE, read_tables
from hireledger.storage import published
from hireledger.storage.catalog import register, register_all, register_existing_tables
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse

REVENUE_SHARES = """
    SELECT user_id, first_name, last_name, email, total_spending,
           try_divide(
               total_spending,
               (SELECT overall_total_revenue FROM overall_transaction_statistics WHERE date = :run_date)
           ) AS revenue_share
    FROM user_transaction_summary
    WHERE date = :run_date"""


def _publish_and_read(
    table: published.PublishedTable, df: DataFrame, output: str | None, run_date: str
) -> DataFrame:
    warehouse = Warehouse.at(df.sparkSession, output)
    warehouse.publish(table, df, run_date)
    return warehouse.published(table, run_date)


def publish_user_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the per-user summary, partitioned by run date.

    Returns the published `user_transaction_summary` rows. A rerun overwrites only that date's partition.
    """
    summary_df = user_transaction_summary(spark, data_dir, run_date)
    return _publish_and_read(published.USER_SUMMARY, summary_df, output, run_date)


def overall_transaction_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish total revenue, average transaction value, transaction count and distinct user and vehicle counts.

    Always produces one row, which reconciles with the per-user summary. Distinct counts are exact and include
    vehicles missing from the vehicles table. A rerun overwrites only that date's partition.
    """
    spending_df = user_figures.aggregate_spending_by_user_and_vehicle(
        *read_tables(spark, data_dir, RENTALS, USERS)
    )
    statistics_df = user_figures.compute_overall_statistics(spending_df, run_date)
    return _publish_and_read(
        published.OVERALL_STATISTICS, statistics_df, output, run_date
    )


def top_users_by_spending(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the top 100 users by total spending.

    Rows come from the per-user summary. Ties are broken by the user columns, so the result is
    deterministic.
    """
    top_users_df = user_figures.get_top_users(
        user_transaction_summary(spark, data_dir, run_date)
    )
    return _publish_and_read(published.TOP_USERS, top_users_df, output, run_date)


def publish_location_performance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish location metrics, partitioned by run date, state and city.

    Returns the published `location_performance` rows. A rerun also removes that date's stale partitions for
    cities that no longer have rentals.
    """
    metrics_df = location_performance(spark, data_dir, run_date)
    return _publish_and_read(
        published.LOCATION_PERFORMANCE, metrics_df, output, run_date
    )


def vehicle_type_performance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish revenue, transaction count and average duration and amount, partitioned by run date and vehicle type.

    Types are taken verbatim from the vehicles table, and missing types form a separate group. Rentals with
    unparseable timestamps are excluded only from the duration metric. Returns the published rows.
    """
    rentals_df, vehicles_df, locations_df = read_tables(
        spark, data_dir, RENTALS, VEHICLES, LOCATIONS
    )
    metrics_df = fleet_figures.compute_standalone_vehicle_type_performance(
        rentals_df, vehicles_df, locations_df, run_date
    )
    return _publish_and_read(
        published.VEHICLE_TYPE_PERFORMANCE, metrics_df, output, run_date
    )


def enriched_rentals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rentals enriched with vehicle type, locations, parsed timestamps and duration.

    This detail table supports ad hoc analysis beyond the fleet metrics. Duplicates are preserved exactly as
    those metrics count them, so aggregating it reproduces the published values. A rerun overwrites the table.
    """
    enriched_df = enrichment.enriched_rentals(
        *read_tables(spark, data_dir, RENTALS, VEHICLES, LOCATIONS)
    )
    return Warehouse.at(spark, output).save("enriched_rentals", enriched_df)


def statistics_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill cumulative month-end snapshots of the overall statistics and return the history.

    Each month with rentals uses the first day of the next month as its run date and includes all rentals
    started before then. Rentals with an unparseable start time cannot be assigned a month and are excluded.
    """
    return backfill_statistics(
        *read_tables(spark, data_dir, RENTALS, USERS), Warehouse.at(spark, output)
    )


def kpi_top_location(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the location with the highest revenue.

    Publishes and registers the location table, then queries it for the run date. Ties are broken by lowest ID.
    """
    warehouse = Warehouse.at(spark, output)
    publish_location_performance(spark, data_dir, warehouse.root, run_date)
    register(warehouse, published.LOCATION_PERFORMANCE, run_date)
    return analyst.execute_sql(warehouse, analyst.TOP_LOCATION, run_date=run_date)


def kpi_top_vehicle_type(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the most rented vehicle type.

    Publishes and registers the vehicle type table, then queries it for the run date. Ties are broken by
    vehicle type in ascending order.
    """
    warehouse = Warehouse.at(spark, output)
    vehicle_type_performance(spark, data_dir, warehouse.root, run_date)
    register(warehouse, published.VEHICLE_TYPE_PERFORMANCE, run_date)
    return analyst.execute_sql(warehouse, analyst.TOP_VEHICLE_TYPE, run_date=run_date)


def kpi_top_spenders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Return the top ten users by spending, with their names and emails.

    Publishes and registers the table of the top 100 users, then queries it for the run date.
    """
    warehouse = Warehouse.at(spark, output)
    top_users_by_spending(spark, data_dir, warehouse.root, run_date)
    register(warehouse, published.TOP_USERS, run_date)
    return analyst.execute_sql(warehouse, analyst.TOP_SPENDERS, run_date=run_date)


def preview_overall_statistics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Save a preview of the overall statistics row to verify that it can be queried through the catalog.

    Publishes and registers the table, writes `previews/overall_transaction_statistics` and reads it back.
    """
    warehouse = Warehouse.at(spark, output)
    overall_transaction_statistics(spark, data_dir, warehouse.root, run_date)
    register(warehouse, published.OVERALL_STATISTICS, run_date)
    return analyst.save_preview(warehouse, published.OVERALL_STATISTICS, run_date)


def preview_user_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Save ten arbitrary rows of the per-user summary to verify that it can be queried through the catalog.

    Publishes and registers the full table, writes `previews/user_transaction_summary` and reads it back.
    """
    warehouse = Warehouse.at(spark, output)
    publish_user_summary(spark, data_dir, warehouse.root, run_date)
    register(warehouse, published.USER_SUMMARY, run_date)
    return analyst.save_preview(warehouse, published.USER_SUMMARY, run_date)


def analyst_query_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Compute each user's share of revenue in SQL and export it as CSV.

    Publishes and registers the user summary and overall statistics, queries them and reads back the export.
    Use `analyst.export_query` or the `sql --save` command to export an arbitrary query.
    """
    warehouse = Warehouse.at(spark, output)
    rentals_df, users_df = read_tables(spark, data_dir, RENTALS, USERS)
    spending_df = stage(
        user_figures.aggregate_spending_by_user_and_vehicle(rentals_df, users_df)
    )
    summary_df = user_figures.build_user_summary(spending_df, users_df, run_date)
    statistics_df = user_figures.compute_overall_statistics(spending_df, run_date)
    run_concurrently(
        spark,
        lambda: warehouse.publish(published.USER_SUMMARY, summary_df, run_date),
        lambda: warehouse.publish(
            published.OVERALL_STATISTICS, statistics_df, run_date
        ),
    )
    register_all(
        warehouse, [published.USER_SUMMARY, published.OVERALL_STATISTICS], run_date
    )
    return analyst.export_query(
        warehouse, REVENUE_SHARES, warehouse.path("revenue_shares"), run_date=run_date
    )


def _run_both_jobs(
    data_dir: str, warehouse: Warehouse, run_date: str, also_on: Collection[str] = ()
) -> None:
    spark = warehouse.spark
    options = JobOptions(allow_empty=True)
    rentals_df, users_df, vehicles_df, locations_df = read_tables(
        spark, data_dir, RENTALS, USERS, VEHICLES, LOCATIONS
    )
    run_concurrently(
        spark,
        lambda: publish_user_tables(
            rentals_df, users_df, warehouse, run_date, options, also_on
        ),
        lambda: publish_fleet_tables(
            rentals_df, vehicles_df, locations_df, warehouse, run_date, options, also_on
        ),
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None, run_date: str
) -> Warehouse:
    """Run the user and fleet jobs, register all five tables (even if empty) and return the warehouse."""
    warehouse = Warehouse.at(spark, output)
    _run_both_jobs(data_dir, warehouse, run_date)
    register_all(warehouse, published.TABLES, run_date)
    return warehouse


def published_schema_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish and register all five tables, then validate their schemas and raise on any mismatch.

    Returns one row per table and column, with the data type and partition role reported by the catalog.
    This prevents schema drift from silently breaking analysts' queries.
    """
    return published_checks.check_schemas(
        _build_warehouse(spark, data_dir, output, run_date)
    )


def published_content_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish and register all five tables, then count their rows through the catalog.

    Returns one row per table. Empty tables are only flagged here, whereas they would fail the daily run.
    """
    return published_checks.build_content_report(
        _build_warehouse(spark, data_dir, output, run_date), run_date
    )


def catalog_reopen(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    previous_date: str = "2023-12-31",
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish two run dates, then count each table's rows and partitions from a new Spark session.

    Both dates share the same input, so the output is computed once. The writer does not register any tables.
    The reader session rebuilds the catalog from the output directory alone, in the same way as the
    `sql` command.
    """
    warehouse = Warehouse.at(spark, output)
    _run_both_jobs(data_dir, warehouse, run_date, also_on={previous_date} - {run_date})
    reader_warehouse = Warehouse.at(spark.newSession(), warehouse.root)
    inventory_df = published_checks.build_catalog_inventory(
        reader_warehouse, register_existing_tables(reader_warehouse)
    )
    return create_literal_df(spark, inventory_df.collect(), inventory_df.schema)


def rental_consolidation_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Deduplicate rentals across the export, uploads and deliveries, and publish monthly totals.

    Keeps the latest version of each rental that has a user, a vehicle and a finite amount. Returns one row per
    UTC start month, plus one for unparseable start times. Writes `consolidated_rentals`,
    `refused_consolidation_files` and a dead-letter table per source, and registers `monthly_rental_totals`.
    """
    source_dfs = read_tables(spark, data_dir, RENTALS, UPLOADS, DELIVERIES)
    return consolidate_rentals(*source_dfs, Warehouse.at(spark, output), run_date)
