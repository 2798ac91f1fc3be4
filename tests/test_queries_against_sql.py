"""Compare every query that has a SQL equivalent against DuckDB, row by row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from hireledger.incremental import queries as incremental
from hireledger.incremental import sql as incremental_sql
from hireledger.jobs import queries as jobs
from hireledger.jobs import sql as jobs_sql
from hireledger.plans import queries as plans
from hireledger.plans import sql as plans_sql
from hireledger.quality import queries as quality
from hireledger.quality import sql as quality_sql
from hireledger.reports import queries as reports
from hireledger.reports import sql as reports_sql
from hireledger.session import configured
from hireledger.streaming import queries as streaming
from hireledger.streaming import sql as streaming_sql
from hireledger.uploads import queries as uploads
from hireledger.uploads import sql as uploads_sql
from tests.awkward import LARGE_DATA_CONF
from tests.comparison import assert_matches_sql

SQL_BY_QUERY = {
    plans.user_transaction_summary: plans_sql.USER_SUMMARY,
    plans.location_performance: plans_sql.LOCATION_PERFORMANCE,
    plans.top_users_movement: plans_sql.TOP_USERS_MOVEMENT,
    plans.rental_duration: plans_sql.RENTAL_DURATION,
    plans.join_rentals_users: plans_sql.RENTALS_WITH_USERS,
    plans.join_rentals_vehicles: plans_sql.RENTALS_WITH_VEHICLES,
    plans.join_pickup_dropoff_locations: plans_sql.RENTALS_WITH_LOCATIONS,
    jobs.overall_transaction_statistics: plans_sql.OVERALL_STATISTICS,
    jobs.top_users_by_spending: plans_sql.TOP_USERS,
    jobs.vehicle_type_performance: plans_sql.VEHICLE_TYPE_PERFORMANCE,
    jobs.publish_user_summary: plans_sql.USER_SUMMARY,
    jobs.publish_location_performance: plans_sql.LOCATION_PERFORMANCE,
    jobs.enriched_rentals: plans_sql.ENRICHED_RENTALS,
    jobs.statistics_backfill: plans_sql.STATISTICS_BY_MONTH_END,
    jobs.kpi_top_location: jobs_sql.HIGHEST_REVENUE_LOCATION,
    jobs.kpi_top_vehicle_type: jobs_sql.MOST_RENTED_VEHICLE_TYPE,
    jobs.kpi_top_spenders: jobs_sql.TEN_TOP_SPENDERS,
    jobs.preview_overall_statistics: jobs_sql.STATISTICS_PREVIEW,
    jobs.analyst_query_export: jobs_sql.REVENUE_SHARE_PER_USER,
    jobs.published_content_check: jobs_sql.CONTENT_REPORT,
    jobs.catalog_reopen: jobs_sql.TABLES_AFTER_TWO_RUNS,
    jobs.rental_consolidation_job: jobs_sql.CONSOLIDATED_MONTHS,
    quality.valid_users: quality_sql.VALID_USERS,
    quality.valid_rentals_user: quality_sql.VALID_USER_RENTALS,
    quality.valid_rentals_vehicle: quality_sql.VALID_FLEET_RENTALS,
    quality.valid_vehicles: quality_sql.VALID_VEHICLES,
    quality.valid_locations: quality_sql.VALID_LOCATIONS,
    quality.dead_letter_rentals: quality_sql.REJECTED_RENTALS,
    quality.dead_letter_users: quality_sql.REJECTED_USERS,
    quality.dead_letter_vehicles: quality_sql.REJECTED_VEHICLES,
    quality.dead_letter_locations: quality_sql.REJECTED_LOCATIONS,
    quality.dead_letter_summary: quality_sql.REJECTION_SUMMARY,
    quality.rental_anomaly_summary: quality_sql.RENTAL_ANOMALIES,
    quality.feed_column_profile: quality_sql.COLUMN_PROFILE,
    quality.orphan_references: quality_sql.ORPHAN_KEYS,
    quality.misspelled_references: quality_sql.MISSPELLED_REFERENCES,
    quality.repeated_key_report: quality_sql.DUPLICATE_KEYS,
    quality.revenue_reconciliation: quality_sql.REVENUE_RECONCILIATION,
    quality.daily_volume_alerts: quality_sql.VOLUME_ALERTS,
    quality.delivery_value_drift: quality_sql.VALUE_DRIFT,
    uploads.feed_header_check: uploads_sql.HEADER_REPORT,
    uploads.feed_malformed_records: uploads_sql.MALFORMED_RECORDS,
    uploads.feed_schema_drift: uploads_sql.SCHEMA_DRIFT,
    uploads.feed_repeated_uploads: uploads_sql.REPEATED_UPLOADS,
    uploads.load_rental_files: uploads_sql.LOADED_RENTALS,
    uploads.merge_user_files: uploads_sql.MERGED_USERS,
    uploads.merge_vehicle_files: uploads_sql.MERGED_VEHICLES,
    uploads.merge_location_files: uploads_sql.MERGED_LOCATIONS,
    incremental.upsert_rental_deliveries: incremental_sql.CURRENT_RENTALS,
    incremental.incremental_user_spending: incremental_sql.DELIVERED_USER_TOTALS,
    incremental.dead_letter_replay: incremental_sql.REPLAYED_DEAD_LETTERS,
    incremental.revenue_restatement: incremental_sql.REVENUE_RESTATEMENT,
    incremental.delivery_delays: incremental_sql.REPORTING_DELAYS,
    incremental.delivery_changes: incremental_sql.DELIVERY_CHANGES,
    streaming.stream_file_ingest: streaming_sql.INGESTED_FILES,
    streaming.stream_location_performance: streaming_sql.LIVE_LOCATION_PERFORMANCE,
    streaming.stream_user_spending: streaming_sql.LIVE_USER_SPENDING,
    streaming.stream_hourly_returns: streaming_sql.HOURLY_RETURNS,
    streaming.stream_distinct_rentals: streaming_sql.DISTINCT_RENTALS,
    streaming.stream_vehicle_position: streaming_sql.VEHICLE_POSITIONS,
    streaming.stream_user_sessions: streaming_sql.USER_SESSIONS,
    reports.deduplicated_location_performance: reports_sql.DEDUPLICATED_LOCATION_PERFORMANCE,
    reports.daily_revenue_trend: reports_sql.DAILY_REVENUE_TREND,
    reports.geography_rollup: reports_sql.GEOGRAPHY_ROLLUP,
    reports.top_vehicle_types_by_city: reports_sql.TOP_VEHICLE_TYPES_BY_CITY,
    reports.route_performance: reports_sql.ROUTE_PERFORMANCE,
    reports.location_fleet_balance: reports_sql.FLEET_BALANCE,
    reports.location_peak_load: reports_sql.PEAK_LOAD,
    reports.hourly_demand: reports_sql.HOURLY_DEMAND,
    reports.vehicle_history: reports_sql.VEHICLE_HISTORY,
    reports.rentals_on_inactive_vehicles: reports_sql.RENTALS_ON_INACTIVE_VEHICLES,
    reports.vehicle_utilization: reports_sql.VEHICLE_UTILIZATION,
    reports.vehicle_double_bookings: reports_sql.DOUBLE_BOOKINGS,
    reports.vehicle_turnaround: reports_sql.VEHICLE_TURNAROUND,
    reports.brand_year_performance: reports_sql.BRAND_YEAR_PERFORMANCE,
    reports.price_outliers: reports_sql.PRICE_OUTLIERS,
    reports.user_rfm_scores: reports_sql.RFM_SCORES,
    reports.spend_concentration: reports_sql.SPEND_CONCENTRATION,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.signup_conversion: reports_sql.SIGNUP_CONVERSION,
    reports.rolling_active_users: reports_sql.ROLLING_ACTIVE_USERS,
    reports.dormant_users: reports_sql.DORMANT_USERS,
    reports.expired_license_rentals: reports_sql.EXPIRED_LICENSE_RENTALS,
    reports.vehicle_type_revenue_bridge: reports_sql.REVENUE_BRIDGE,
    reports.customer_revenue_movement: reports_sql.CUSTOMER_MOVEMENT,
    reports.repeat_rental_curve: reports_sql.REPEAT_CURVE,
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def comparisons(request, spark):
    """Yield a comparison future per selected query. They run concurrently because one query leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(query):
        assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])

    with configured(
        spark, LARGE_DATA_CONF if request.param == "awkward" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(compare, query)
            for query in SQL_BY_QUERY
            if query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
