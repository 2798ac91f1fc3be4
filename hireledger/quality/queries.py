"""Named data quality queries over the feeds in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.operators.rows import union_all
from hireledger.operators.validation import accepted
from hireledger.quality import inspection, integrity, monitoring
from hireledger.quality.dead_letters import quarantine_rejects, summarize_rejections
from hireledger.quality.sampling import stratified_sample
from hireledger.sources import feeds
from hireledger.sources.feeds import FEEDS, RENTALS, RULES, ValidationRule
from hireledger.sources.tables import DEFAULT_RUN_DATE, read_table, read_tables
from hireledger.storage.warehouse import Warehouse, dead_letter_folder_name


def valid_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user records that have an id, first and last name, email and signup date.

    These are the rows that the customer job joins. Duplicates are kept, and empty strings count as missing.
    """
    return accepted(read_table(spark, data_dir, feeds.USERS), feeds.USERS_RULE)


def valid_rentals_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals that pass the customer job's validation, which requires all three ids and an amount.

    Duplicates are kept. Empty strings and NaN amounts count as missing; timestamps and locations are not checked.
    """
    return accepted(read_table(spark, data_dir, RENTALS), feeds.USER_RENTALS_RULE)


def valid_rentals_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rentals that pass the fleet job's validation, which requires every column except the user id.

    Duplicates are kept. Empty strings and NaN amounts count as missing; timestamps must be present but need
    not be parseable.
    """
    return accepted(read_table(spark, data_dir, RENTALS), feeds.FLEET_RENTALS_RULE)


def valid_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle records that have an id and a type.

    The fleet job quarantines invalid records, but still joins them unless configured to use only valid dimensions.
    """
    return accepted(read_table(spark, data_dir, feeds.VEHICLES), feeds.VEHICLES_RULE)


def valid_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location records that have an id, name, city and state.

    The fleet job quarantines invalid records, but still joins them unless configured to use only valid dimensions.
    """
    return accepted(read_table(spark, data_dir, feeds.LOCATIONS), feeds.LOCATIONS_RULE)


def _quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    run_date: str,
    *rules: ValidationRule
) -> Warehouse:
    warehouse = Warehouse.at(spark, output)
    quarantine_rejects(
        warehouse,
        run_date,
        [(rule, read_table(spark, data_dir, rule.feed)) for rule in rules],
    )
    return warehouse


def _load_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    run_date: str,
    feed: feeds.Feed,
) -> DataFrame:
    rules = [rule for rule in RULES if rule.feed is feed]
    warehouse = _quarantine(spark, data_dir, output, run_date, *rules)
    return union_all(
        warehouse.dead_letters(
            rule.job, feed, dead_letter_folder_name(run_date)
        ).select(F.lit(rule.job).alias("job"), "*")
        for rule in rules
    )


def dead_letter_rentals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Quarantine the rentals that each job rejects and read back both dead-letter outputs.

    One row per job and distinct rejected rental, with its original values. Each job has its own CSV
    directory per run date, so neither can overwrite the other's output.
    """
    return _load_dead_letters(spark, data_dir, output, run_date, RENTALS)


def dead_letter_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Quarantine incomplete user records and read back the dead-letter output.

    One row per distinct user record with a missing id, name, email or signup date.
    """
    return _load_dead_letters(spark, data_dir, output, run_date, feeds.USERS)


def dead_letter_vehicles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Quarantine vehicle records with a missing id or type and read back the dead-letter output.

    One row per distinct rejected record, for the owner of the vehicle registry to complete.
    """
    return _load_dead_letters(spark, data_dir, output, run_date, feeds.VEHICLES)


def dead_letter_locations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Quarantine incomplete location records and read back the dead-letter output.

    One row per distinct location record with a missing id, name, city or state.
    """
    return _load_dead_letters(spark, data_dir, output, run_date, feeds.LOCATIONS)


def dead_letter_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Quarantine invalid rows from all feeds and count rows by validation rule and missing columns.

    This shows which upstream source needs fixing. One row per job, feed and combination of missing columns;
    valid rows are listed under 'none', so that each rule's counts sum to its feed's row count.
    """
    _quarantine(spark, data_dir, output, run_date, *RULES)
    return union_all(
        summarize_rejections(feed, read_table(spark, data_dir, feed)) for feed in FEEDS
    )


def rental_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rentals, unparseable timestamps, non-positive durations and non-positive or NaN amounts.

    One row for the whole feed. Apart from NaN amounts, none of these anomalies fails validation, so
    they affect the published metrics.
    """
    return inspection.count_rental_anomalies(read_table(spark, data_dir, RENTALS))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct values, padding and length for every column of the four feeds.

    One row per feed and column, even if the feed is empty. Distinct counts are exact. Padding and length
    apply to string columns and are null for numeric columns.
    """
    return union_all(
        inspection.profile_columns(feed.name, read_table(spark, data_dir, feed))
        for feed in FEEDS
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user, vehicle and location ids in rentals that have no match in their dimension feed.

    One row per rental column and orphan key, with its rental count and the sum of its finite amounts. The jobs
    drop rentals with unmatched users or vehicles without dead-lettering them; this report makes them visible.
    """
    return integrity.find_orphan_keys(*read_tables(spark, data_dir, *FEEDS))


def misspelled_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan user and vehicle ids that match a known id after normalizing case and spaces.

    One row per orphan id that matches exactly one known id, with the affected revenue. Correcting the id
    upstream includes its rentals in the published metrics.
    """
    return integrity.find_misspelled_references(
        *read_tables(spark, data_dir, RENTALS, feeds.USERS, feeds.VEHICLES)
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user, vehicle and location ids, which inflate the published metrics through join fan-out.

    One row per feed and id with more than one row. `distinct_rows` distinguishes exact duplicates from
    conflicting records.
    """
    return integrity.find_duplicate_keys(*read_tables(spark, data_dir, *FEEDS))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two jobs' revenue by showing how often each drops or duplicates a rental.

    One row per combination of rental multiplicities in the customer job and the fleet job. The rental counts
    sum to the feed's row count, and each job's revenue column sums to its published revenue.
    """
    return integrity.reconcile_revenue(*read_tables(spark, data_dir, *FEEDS))


def daily_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    threshold: float = 3.0,
) -> DataFrame:
    """Detect anomalous daily pickup volumes per location, which may indicate a missing or duplicated file.

    One row per location and day that deviates from the same-weekday mean of the previous eight weeks by more
    than 50% and by more than `threshold` standard deviations. Days with no rows are also evaluated.
    """
    return monitoring.detect_volume_anomalies(
        read_table(spark, data_dir, RENTALS), run_date, threshold=threshold
    )


def delivery_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between exported and delivered rentals to detect upstream unit or time zone changes.

    One row each for amount, duration, weekday, hour, pickup location and one-way trips, with its population
    stability index (PSI). An index more than 0.25 above its `noise_level` should be investigated.
    """
    return monitoring.compute_value_drift(
        *read_tables(spark, data_dir, RENTALS, feeds.DELIVERIES)
    )


def inspection_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rentals, stratified by pickup location.

    Up to `size` distinct rows per location, so that small branches are inspected as closely as large ones;
    null pickup locations form their own stratum. The same `seed` returns the same rows.
    """
    return stratified_sample(
        read_table(spark, data_dir, RENTALS), "pickup_location", size, seed
    )
