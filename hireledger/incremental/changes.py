"""Change log of rental deliveries, for auditing metrics that changed after they were reported."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import (
    all_of,
    finite_or_null,
    has,
    is_populated,
    concat_matching_names,
    null_to_zero,
)
from hireledger.incremental.deliveries import VERSION_COLUMNS, exported_rentals
from hireledger.operators.ordered import (
    RunningAggregate,
    with_running_aggregates_per_key,
)
from hireledger.operators.rows import union_all
from hireledger.operators.skew import HotKeys, skewed_join
from hireledger.sources.feeds import RENTALS

_NON_KEY_FIELDS = [field for field in RENTALS.schema if field.name != RENTALS.key]


def classify_delivery_changes(rentals: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each delivery that has a `rental_id` with the previous delivered or exported version.

    `kind` is 'new' if there is no previous version, 'resent' if nothing changed, 'completed' if only missing
    values changed, and 'corrected' otherwise. A missing amount is treated as 0 in `amount_change`.
    """
    keyed_deliveries = deliveries.filter(has("rental_id"))
    matched_rentals = skewed_join(
        rentals,
        keyed_deliveries.select("rental_id").distinct(),
        "rental_id",
        "left_semi",
    )
    # Exported rows have a null `received_at`, so they sort before any delivery.
    version = F.struct(
        *VERSION_COLUMNS, *(field.name for field in _NON_KEY_FIELDS)
    ).alias("version")
    versions = union_all([keyed_deliveries, exported_rentals(matched_rentals)]).select(
        "rental_id", *VERSION_COLUMNS, version
    )

    def with_previous_version(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return with_running_aggregates_per_key(
            df,
            hot_keys,
            VERSION_COLUMNS,
            previous=RunningAggregate(F.max, F.col("version")),
        )

    version_pairs = (
        HotKeys.find("rental_id", deliveries)
        .apply(with_previous_version, versions)
        .filter(has("delivery_id"))
    )
    # From here on, unqualified non-key columns hold the previous version's values.
    version_pairs = version_pairs.withColumns(
        {field.name: F.col("previous")[field.name] for field in _NON_KEY_FIELDS}
    )
    is_unchanged = {
        field.name: F.col("version")[field.name].eqNullSafe(F.col(field.name))
        for field in _NON_KEY_FIELDS
    }
    change_type = (
        F.when(~has("previous"), "new")
        .when(all_of(is_unchanged.values()), "resent")
        .when(
            all_of(
                is_unchanged[field.name] | ~is_populated(field)
                for field in _NON_KEY_FIELDS
            ),
            "completed",
        )
        .otherwise("corrected")
    )
    changed_columns = F.when(
        has("previous"),
        concat_matching_names(
            {name: ~unchanged for name, unchanged in is_unchanged.items()}
        ),
    )
    return version_pairs.select(
        "delivery_id",
        "received_at",
        "rental_id",
        change_type.alias("kind"),
        changed_columns.alias("changed_columns"),
        (
            null_to_zero(finite_or_null("version.total_amount"))
            - null_to_zero(finite_or_null("total_amount"))
        ).alias("amount_change"),
    )
