"""Recommend pickup locations that a customer has not used yet.

A customer's home is their most-used location. Recommendations come from the locations used by others with the
same home, falling back to overall popularity. Counting co-occurrences with one home per customer, rather than
between all location pairs, keeps the cost linear in visits no matter how many locations a customer has used.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import date_to_epoch_seconds
from hireledger.functions.values import has
from hireledger.models.reporting import report_quality
from hireledger.operators.rows import top_n_per_key, union_all, count_row_occurrences
from hireledger.operators.skew import skewed_join
from hireledger.plans.rentals import filter_valid_start
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse

NAME = "location_recommendations"

_VISIT_KEYS = ["user_id", "location_id"]


def _count_visits(rentals: DataFrame, cutoff: str) -> DataFrame:
    """Count pickups before the cutoff per user and location; pairs with only later pickups get 0."""
    valid_rentals = filter_valid_start(
        rentals.filter(has("user_id", "pickup_location"))
    )
    by_user_location = valid_rentals.groupBy(
        "user_id", F.col("pickup_location").alias("location_id")
    )
    return by_user_location.agg(
        F.count_if(F.col("start") < date_to_epoch_seconds(cutoff)).alias("pickups")
    )


def _rank_locations(past_visits: DataFrame, users: DataFrame) -> DataFrame:
    """Rank locations (`position`) by user count within each `home`; a null home holds the global ranking."""
    user_counts = count_row_occurrences(
        past_visits.join(users, "user_id").select("home", "location_id"), "fans"
    )
    with_global = user_counts.withColumn(
        "home", F.explode(F.array("home", F.lit(None)))
    )
    totals = with_global.groupBy("home", "location_id").agg(F.sum("fans").alias("fans"))
    totals = totals.withColumn(
        "all_fans", F.max("fans").over(Window.partitionBy("location_id"))
    )
    rank_window = Window.partitionBy("home").orderBy(
        F.desc("fans"), F.desc("all_fans"), "location_id"
    )
    return totals.select(
        "home", "location_id", F.row_number().over(rank_window).alias("position")
    )


def _select_recommendations(
    users: DataFrame, rankings: DataFrame, past_visits: DataFrame, top_n: int
) -> DataFrame:
    """Select each user's first `top_n` unvisited locations from their home ranking, then from the global ranking.

    Only visited locations are excluded, so fetching that many candidates plus `top_n` is always enough.
    """
    slots = users.withColumn(
        "chart", F.explode(F.array_distinct(F.array("home", F.lit(None))))
    ).select(
        "user_id",
        "chart",
        F.explode(F.sequence(F.lit(1), F.col("used").cast("int") + top_n)).alias(
            "entry"
        ),
    )
    slots = slots.select("user_id", F.concat_ws(":", "entry", "chart").alias("place"))
    candidates = skewed_join(
        slots,
        rankings.withColumn("place", F.concat_ws(":", "position", "home")),
        "place",
    )
    unvisited = (
        union_all([candidates.drop("place"), past_visits])
        .repartition("user_id")
        .groupBy(*_VISIT_KEYS)
        .agg(
            F.min(F.when(has("home"), F.col("position"))).alias("at_home"),
            F.min("position").alias("anywhere"),
            F.count("pickups").alias("visited"),
        )
        .filter(F.col("visited") == 0)
    )
    ranked = top_n_per_key(
        unvisited,
        ["user_id"],
        [F.asc_nulls_last("at_home"), F.asc("anywhere")],
        top_n,
        "list_rank",
    )
    return ranked.select("user_id", "list_rank", "location_id")


def recommend_locations(
    rentals: DataFrame, warehouse: Warehouse, cutoff: str, top_n: int = 5
) -> DataFrame:
    """Write `top_n` recommendations for each user who rented before `cutoff`, using only pre-cutoff data.

    The quality report gives the hit rate among users who later visit a new location, alongside that of a
    baseline that recommends the most popular unvisited locations.
    """
    visits = stage(_count_visits(rentals, cutoff))
    past_visits = visits.filter(F.col("pickups") > 0)
    home_location = F.min(F.struct(-F.col("pickups"), "location_id")).location_id
    users = stage(
        past_visits.groupBy("user_id").agg(
            home_location.alias("home"), F.count("*").alias("used")
        )
    )
    rankings = stage(_rank_locations(past_visits, users))
    recommendations = warehouse.save(
        NAME, _select_recommendations(users, rankings, past_visits, top_n)
    )

    candidates = rankings.filter(~has("home")).select("location_id")
    test_visits = skewed_join(
        visits.filter(F.col("pickups") == 0), candidates, "location_id"
    ).join(users, "user_id")
    test_users = test_visits.select(
        "user_id", "used", F.lit(None).cast("long").alias("home")
    ).distinct()
    baseline = _select_recommendations(
        test_users, rankings, past_visits, top_n
    ).withColumnRenamed("list_rank", "popular_rank")
    metrics = (
        test_visits.join(recommendations, _VISIT_KEYS, "left")
        .join(baseline, _VISIT_KEYS, "left")
        .groupBy("user_id")
        .agg(
            F.bool_or(has("list_rank")).alias("hit"),
            F.bool_or(has("popular_rank")).alias("baseline_hit"),
        )
        .agg(
            F.count("*").alias("test_users"),
            *(
                F.avg(F.col(name).cast("int")).alias(f"{name}_rate")
                for name in ("hit", "baseline_hit")
            ),
        )
    )
    report_quality(warehouse, NAME, metrics)
    return recommendations
