"""Named queries over the uploaded files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.sources.feeds import LOCATIONS, UPLOADS, USERS, VEHICLES
from hireledger.sources.tables import read_table, read_tables
from hireledger.storage.warehouse import Warehouse
from hireledger.uploads import audits, loading


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each upload's header has the columns that each job requires.

    Returns one row per file and job that reads its feed, listing all missing columns. Names must match exactly;
    column order and extra columns are ignored.
    """
    return audits.validate_headers(read_table(spark, data_dir, UPLOADS))


def feed_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded records with too few or too many fields.

    A load silently pads or truncates these. Returns one row per record, with its record number and raw text.
    """
    return audits.find_malformed_records(read_table(spark, data_dir, UPLOADS))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns in each feed's uploads, when they first appeared, and whether their values are numeric.

    Returns one row per feed and column name, so new or renamed columns are visible as soon as they appear.
    Files whose header lacks the feed's key column are excluded.
    """
    return audits.detect_schema_drift(read_table(spark, data_dir, UPLOADS))


def feed_repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate an earlier file under another name, with their record counts.

    Returns one row per duplicate, with the path of the first upload of that content to the same feed.
    """
    return audits.find_duplicate_uploads(read_table(spark, data_dir, UPLOADS))


def load_rental_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load rental uploads with varying schemas into one typed table.

    Loads every record from files that have the rental id, vehicle id and amount columns. Missing or
    malformed values become null. Writes `loaded_rentals` and `refused_rental_files`.
    """
    return loading.load_rentals(
        read_table(spark, data_dir, UPLOADS), Warehouse.at(spark, output)
    )


def merge_user_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge user uploads into a table with the latest valid record for each user.

    The latest upload overwrites a user's entire row, and merging a file is idempotent. Writes
    `current_users`, `refused_user_files` and dead-letter output.
    """
    return loading.USER_MERGE.run(
        *read_tables(spark, data_dir, USERS, UPLOADS), Warehouse.at(spark, output)
    )


def merge_vehicle_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge vehicle uploads into a table with the latest valid record for each vehicle.

    The vehicle registry resends old records, so they are ordered by `last_update_timestamp` and upload time only
    breaks ties. Writes `current_vehicles`, `refused_vehicle_files` and dead-letter output.
    """
    return loading.VEHICLE_MERGE.run(
        *read_tables(spark, data_dir, VEHICLES, UPLOADS), Warehouse.at(spark, output)
    )


def merge_location_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge location uploads into a table with the latest valid record for each location.

    Keeps each location's most recently uploaded record that has a name, city and state. Writes
    `current_locations`, `refused_location_files` and dead-letter output.
    """
    return loading.LOCATION_MERGE.run(
        *read_tables(spark, data_dir, LOCATIONS, UPLOADS), Warehouse.at(spark, output)
    )
