"""Per-user spending totals, updated incrementally from deliveries without a full recomputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hireledger.functions.values import cents, has, is_finite, null_to_zero, sum_or_zero
from hireledger.incremental.deliveries import (
    DAYS_PER_BATCH,
    VERSION_COLUMNS,
    iter_delivery_batches,
    get_latest_deliveries,
)
from hireledger.sources.feeds import BIGINT, TEXT, TIMESTAMP, build_schema
from hireledger.storage.batches import ProcessedInputLog
from hireledger.storage.keyed import KeyedTable, is_newer
from hireledger.storage.warehouse import Warehouse

# Use exact arithmetic so that retracting even an extreme amount causes no precision loss in the remaining total.
_CENTS_TYPE = DecimalType(38, 0)
# The largest amounts in cents overflow any decimal type, so multiples of this unit are stored separately in `heaps`.
_HIGH_PART_UNIT = 2.0**64
_LEDGER_SCHEMA = build_schema(
    rental_id=TEXT,
    received_at=TIMESTAMP,
    delivery_id=BIGINT,
    user_id=TEXT,
    cents=_CENTS_TYPE,
    heaps=_CENTS_TYPE,
    replaced_user_id=TEXT,
    replaced_cents=_CENTS_TYPE,
    replaced_heaps=_CENTS_TYPE,
)
_TOTALS_SCHEMA = build_schema(
    user_id=TEXT, rentals=BIGINT, cents=_CENTS_TYPE, heaps=_CENTS_TYPE
)


class UserTotals:
    """Maintains two tables: a ledger of each rental's current and previous contribution, and per-user totals.

    Each batch is written to the ledger first and then applied to the totals. Both tables track their
    committed batches, so a restart applies only those still missing from the totals.
    """

    def __init__(self, warehouse: Warehouse):
        spark = warehouse.spark
        self._ledger = KeyedTable(
            spark,
            warehouse.path("user_totals_ledger"),
            _LEDGER_SCHEMA,
            ["rental_id"],
            bucketed=True,
        )
        self._totals = KeyedTable(
            spark,
            warehouse.path("user_totals"),
            _TOTALS_SCHEMA,
            ["user_id"],
            bucketed=True,
        )
        self._applied = ProcessedInputLog(
            spark,
            warehouse.path("user_totals_deliveries"),
            build_schema(delivery_id=BIGINT),
        )

    def catch_up(
        self, deliveries: DataFrame, days_per_batch: int = DAYS_PER_BATCH
    ) -> None:
        """Apply unprocessed deliveries, one batch per time window."""
        for batch_id, batch_df in iter_delivery_batches(
            self._applied.others(deliveries), days_per_batch
        ):
            self.apply(batch_id, batch_df)
            self._applied.record(batch_df)

    def apply(self, batch_id: str, deliveries: DataFrame) -> None:
        self.enter(batch_id, deliveries)
        self.post()

    def enter(self, batch_id: str, deliveries: DataFrame) -> None:
        """Upsert newer rental versions into the ledger. Those missing a user, vehicle or amount contribute nothing."""
        if batch_id in self._ledger.batches:
            return
        is_valid = has("user_id", "vehicle_id") & is_finite("total_amount")
        amount_cents = F.when(is_valid, cents("total_amount"))
        newer_versions = self._ledger.with_stored(
            get_latest_deliveries(deliveries)
        ).filter(is_newer(*VERSION_COLUMNS))
        entries = newer_versions.select(
            "rental_id",
            *VERSION_COLUMNS,
            F.when(is_valid, F.col("user_id")).alias("user_id"),
            (amount_cents % _HIGH_PART_UNIT).alias("cents"),
            ((amount_cents - amount_cents % _HIGH_PART_UNIT) / _HIGH_PART_UNIT).alias(
                "heaps"
            ),
            *(
                F.col(f"stored.{name}").alias(f"replaced_{name}")
                for name in ("user_id", "cents", "heaps")
            ),
        )
        self._ledger.upsert(batch_id, entries)

    def post(self) -> None:
        """Apply pending ledger batches to the totals, deleting users with no remaining rentals."""
        for batch_id in self._ledger.batches[len(self._totals.batches) :]:
            deltas = self._totals.with_stored(
                _compute_user_deltas(self._ledger.upserted_by(batch_id))
            )
            updated_totals = {
                name: F.col(name) + null_to_zero(f"stored.{name}")
                for name in _TOTALS_SCHEMA.names[1:]
            }
            self._totals.upsert(
                batch_id,
                deltas.withColumns(updated_totals),
                removed=F.col("rentals") == 0,
            )

    def read(self) -> DataFrame:
        spending = (
            F.col("cents").cast("double") + F.col("heaps") * _HIGH_PART_UNIT
        ) / 100
        return self._totals.read().select(
            "user_id",
            "rentals",
            spending.alias("total_spending"),
            (spending / F.col("rentals")).alias("average_transaction_value"),
        )


def _compute_user_deltas(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries into the net change in each user's rental count and spending."""
    additions = entries.select("user_id", F.lit(1).alias("rentals"), "cents", "heaps")
    retractions = entries.select(
        "replaced_user_id",
        F.lit(-1),
        -F.col("replaced_cents"),
        -F.col("replaced_heaps"),
    )
    deltas = additions.union(retractions).filter(has("user_id"))
    return deltas.groupBy("user_id").agg(
        *(sum_or_zero(name).alias(name) for name in _TOTALS_SCHEMA.names[1:])
    )
