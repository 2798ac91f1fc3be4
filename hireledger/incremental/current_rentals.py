"""A persisted table holding the current version of each rental."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import has
from hireledger.incremental.deliveries import (
    DAYS_PER_BATCH,
    VERSION_COLUMNS,
    exported_rentals,
    iter_delivery_batches,
    get_latest_deliveries,
)
from hireledger.session import run_concurrently
from hireledger.sources.feeds import BIGINT, DELIVERIES, RENTALS, build_schema
from hireledger.storage.batches import ProcessedInputLog
from hireledger.storage.keyed import KeyedTable
from hireledger.storage.warehouse import Warehouse

JOB = "rental_merge"


class CurrentRentals:
    """Rentals initialized from the export and updated idempotently, regardless of delivery batching or order.

    A merge upserts only the latest versions among unprocessed deliveries. Rows without a `rental_id` cannot
    be matched to a rental and are written to the dead-letter output once.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        spark = warehouse.spark
        path = warehouse.path("current_rentals")
        self._table = KeyedTable(
            spark,
            path,
            DELIVERIES.schema,
            ["rental_id"],
            VERSION_COLUMNS,
            bucketed=True,
        )
        self._applied = ProcessedInputLog(
            spark, warehouse.path("merged_deliveries"), build_schema(delivery_id=BIGINT)
        )

    def start_from(self, rentals: DataFrame) -> None:
        """Initialize the table from the export, unless it already exists."""
        if self._table.batches:
            return
        initial_snapshot = exported_rentals(rentals).withColumns(
            {column: F.lit(None) for column in VERSION_COLUMNS}
        )
        run_concurrently(
            self._warehouse.spark,
            lambda: self._warehouse.quarantine(
                JOB, RENTALS, "export", rentals.filter(~has("rental_id"))
            ),
            lambda: self._table.initialize(initial_snapshot),
        )

    def merge(
        self, deliveries: DataFrame, days_per_batch: int = DAYS_PER_BATCH
    ) -> None:
        """Upsert deliveries by `rental_id`. A newer version replaces the whole row, even with null values."""
        for _, batch_df in iter_delivery_batches(
            self._applied.others(deliveries), days_per_batch
        ):
            rejected_df = batch_df.filter(~has("rental_id"))
            run_concurrently(
                self._warehouse.spark,
                partial(
                    self._warehouse.quarantine,
                    JOB,
                    DELIVERIES,
                    self._applied.next_batch,
                    rejected_df,
                ),
                partial(
                    self._table.upsert,
                    f"batch-{len(self._table.batches)}",
                    get_latest_deliveries(batch_df),
                ),
            )
            self._applied.record(batch_df)

    def read(self) -> DataFrame:
        """Return one row per rental with its source `delivery_id`, which is null for exported rows."""
        return self._table.read().select(*RENTALS.columns, "delivery_id")
