"""Deduplicate rental versions and split deliveries into batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import SECONDS_PER_DAY
from hireledger.functions.values import has
from hireledger.operators.rows import (
    first_per_key,
    desc_nulls_last_order,
    deduplicate_by_key,
)
from hireledger.storage.batches import fingerprint

VERSION_COLUMNS = ("received_at", "delivery_id")
DAYS_PER_BATCH = 21


def exported_rentals(rentals: DataFrame) -> DataFrame:
    """Deduplicate the export by `rental_id`. It has no version order, so the highest-sorting row is kept."""
    return deduplicate_by_key(rentals, "rental_id")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the most recently received delivery per `rental_id`, breaking ties by highest `delivery_id`."""
    return first_per_key(
        deliveries.filter(has("rental_id")),
        ["rental_id"],
        desc_nulls_last_order(*VERSION_COLUMNS),
    )


def iter_delivery_batches(
    deliveries: DataFrame, days_per_batch: int = DAYS_PER_BATCH
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a batch ID and the deliveries for each fixed `received_at` window, oldest first.

    The ID combines the window start with a content fingerprint. A window that gains deliveries after it was
    processed therefore gets a new ID, while an unchanged one can be recognised and skipped.
    """
    window_seconds = days_per_batch * SECONDS_PER_DAY
    received_at = F.col("received_at")
    window_col = F.floor(F.unix_seconds(received_at) / window_seconds).alias("period")
    for window_index, batch_fingerprint in sorted(
        deliveries.groupBy(window_col).agg(fingerprint("delivery_id")).collect()
    ):
        start, end = (
            F.timestamp_seconds(F.lit(bound * window_seconds))
            for bound in (window_index, window_index + 1)
        )
        yield f"day{window_index * days_per_batch}-{batch_fingerprint}", deliveries.filter(
            (received_at >= start) & (received_at < end)
        )
