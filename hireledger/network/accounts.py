"""Entity resolution: find accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import (
    finite_or_null,
    has,
    null_to_zero,
    normalize_text,
    sum_or_zero,
)
from hireledger.graphs.components import connected_components
from hireledger.operators.skew import skewed_join
from hireledger.storage.scratch import stage


def normalize_identifiers(users: DataFrame) -> DataFrame:
    """Return each account's normalized emails, phone numbers and licenses, prefixed with the identifier type.

    Surrounding spaces, ASCII case and non-digit characters in phone numbers are ignored. Empty values
    and all-zero placeholder phone numbers are dropped because they do not identify anyone.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]+", "")
    normalized = users.filter(has("user_id")).select(
        "user_id",
        normalize_text("email").alias("email"),
        F.when(F.col("phone_number").rlike("[1-9]"), digits).alias("phone"),
        normalize_text("driver_license_number").alias("license"),
    )
    identifiers = normalized.unpivot(
        "user_id", normalized.columns[1:], "kind", "value"
    ).filter(F.col("value") != "")
    return identifiers.select(
        "user_id", F.concat_ws(":", "kind", "value").alias("identifier")
    )


def build_account_edges(users: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) linking accounts that share an identifier to their lowest user ID, not to each other."""
    identifiers = stage(normalize_identifiers(users))
    id_ranges = identifiers.groupBy("identifier").agg(
        F.min("user_id").alias("a"), F.max("user_id").alias("highest")
    )
    shared = stage(id_ranges.filter(F.col("a") != F.col("highest")).drop("highest"))
    return skewed_join(identifiers, shared, "identifier").select(
        "a", F.col("user_id").alias("b")
    )


def find_linked_accounts(users: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return every account with the lowest user ID, size and total spending of its connected component."""
    components = connected_components(build_account_edges(users)).toDF(
        "user_id", "label"
    )
    spending = rentals.groupBy("user_id").agg(
        F.sum(finite_or_null("total_amount")).alias("spending")
    )
    group_stats = (
        components.join(spending, "user_id", "left")
        .groupBy("label")
        .agg(
            F.min("user_id").alias("group_id"),
            F.count("*").alias("group_size"),
            sum_or_zero("spending").alias("group_spending"),
        )
    )
    linked = skewed_join(components, group_stats, "label")
    accounts = users.filter(has("user_id")).select("user_id").distinct()
    return (
        accounts.join(spending, "user_id", "left")
        .join(linked, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce("group_spending", null_to_zero("spending")).alias(
                "group_spending"
            ),
        )
    )
