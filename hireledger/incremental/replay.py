"""Repair quarantined rentals using deliveries that supply their missing values."""

from pyspark.sql import DataFrame

from hireledger.functions.values import has
from hireledger.incremental.deliveries import get_latest_deliveries
from hireledger.operators.rows import count_row_occurrences
from hireledger.operators.skew import skewed_join
from hireledger.operators.validation import accepted, rejected
from hireledger.sources.feeds import RENTALS, ValidationRule
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse

# The user and fleet jobs together require every column, so only a complete row repairs a rental for both.
COMPLETENESS_RULE = ValidationRule("replay", RENTALS, tuple(RENTALS.columns))


def replay_dead_letters(
    rentals: DataFrame, deliveries: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Repair each incomplete rental from its latest complete delivery, if any, and return its repair status.

    `rentals` may be the export or a dead-letter dataset. Deliveries used as repairs are written to
    `repaired_rentals`, and unresolved rows, with or without an ID, to the `open` dead-letter output.
    Both outputs are overwritten, so the replay is idempotent.
    """
    incomplete_rentals = stage(rejected(rentals, COMPLETENESS_RULE, distinct=False))
    rejected_counts = count_row_occurrences(
        incomplete_rentals.filter(has("rental_id")).select("rental_id"), "rejected_rows"
    )
    repair_candidates = get_latest_deliveries(accepted(deliveries, COMPLETENESS_RULE))
    repairs = warehouse.save(
        "repaired_rentals",
        repair_candidates.join(rejected_counts.select("rental_id"), "rental_id"),
    )

    unresolved_rentals = skewed_join(
        incomplete_rentals, repairs.select("rental_id"), "rental_id", "left_anti"
    )
    warehouse.quarantine(
        COMPLETENESS_RULE.job, RENTALS, "open", unresolved_rentals.distinct()
    )
    return rejected_counts.join(repairs, "rental_id", "left").select(
        "rental_id",
        "rejected_rows",
        has("delivery_id").alias("repaired"),
        "delivery_id",
        "received_at",
        "total_amount",
    )
