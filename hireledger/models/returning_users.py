"""Predict which customers will rent again.

Training features are computed as of one horizon before the cutoff, or less if the history is short, and each
user is labelled by whether they rented again before the cutoff. The model then scores the same features computed
as of the cutoff.
"""

from itertools import accumulate

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import SECONDS_PER_DAY, date_to_epoch_seconds
from hireledger.functions.values import has
from hireledger.models.reporting import report_quality
from hireledger.plans.rentals import filter_valid_start
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse

NAME = "return_model"


def _features_and_label_as_of(as_of: int, lookback: int, horizon: int) -> Column:
    """Aggregate a user's rental starts into features before `as_of` and a `returned` label for the horizon after it."""
    start = F.col("start")
    past_start = F.when(start < as_of, start)
    past_count = F.count(past_start)
    recent_count = F.count_if(past_start >= as_of - lookback)
    recency_days = (as_of - F.max(past_start)) / SECONDS_PER_DAY
    tenure_days = (as_of - F.min(past_start)) / SECONDS_PER_DAY
    return F.struct(
        past_count.alias("past_rentals"),
        F.bool_or(start.between(as_of, as_of + horizon - 1)).alias("returned"),
        F.array(
            *(
                F.log1p(value)
                for value in (past_count, recent_count, recency_days, tenure_days)
            )
        ).alias("habits"),
    )


def _build_examples(users: DataFrame, snapshot_col: str) -> DataFrame:
    examples = users.select("user_id", f"{snapshot_col}.*").filter(
        F.col("past_rentals") > 0
    )
    return examples.withColumns(
        {
            "features": array_to_vector("habits"),
            "label": F.col("returned").cast("double"),
        }
    )


def _training_offset_seconds(
    starts: DataFrame, cutoff_ts: int, horizon_days: int
) -> int:
    """Return the largest whole-day offset (in seconds, up to the horizon) that at least half of past rentals precede."""
    age_days = F.least(
        F.floor((cutoff_ts - 1 - F.col("start")) / SECONDS_PER_DAY), F.lit(horizon_days)
    )
    age_counts = sorted(
        starts.filter(F.col("start") < cutoff_ts).groupBy(age_days).count().collect(),
        reverse=True,
    )
    half = sum(count for _, count in age_counts) / 2
    cumulative = accumulate(count for _, count in age_counts)
    return next(
        (
            days * SECONDS_PER_DAY
            for (days, _), count in zip(age_counts, cumulative, strict=True)
            if count >= half
        ),
        0,
    )


def predict_returning_users(
    rentals: DataFrame, warehouse: Warehouse, cutoff: str, horizon_days: int = 90
) -> DataFrame:
    """Return the probability of renting within the horizon, and the outcome, for each user seen before `cutoff`."""
    cutoff_ts = date_to_epoch_seconds(cutoff)
    starts = stage(
        filter_valid_start(rentals.filter(has("user_id"))).select("user_id", "start")
    )
    offset = _training_offset_seconds(starts, cutoff_ts, horizon_days)
    snapshots = _features_and_label_as_of(cutoff_ts - offset, offset, offset).alias(
        "earlier"
    ), _features_and_label_as_of(
        cutoff_ts, offset, horizon_days * SECONDS_PER_DAY
    ).alias(
        "current"
    )
    users = stage(starts.groupBy("user_id").agg(*snapshots))
    test_examples = _build_examples(users, "current")
    output_cols = ("user_id", "past_rentals", "returned")
    if test_examples.isEmpty():
        return test_examples.select(
            *output_cols, F.lit(0.0).alias("return_probability")
        )
    training_examples = _build_examples(users, "earlier")
    warehouse.replace(
        NAME, LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_examples).save
    )

    scored = LogisticRegressionModel.load(warehouse.path(NAME)).transform(test_examples)
    scored = scored.withColumn("return_probability", vector_to_array("probability")[1])
    auc = F.lit(
        BinaryClassificationEvaluator(rawPredictionCol="return_probability").evaluate(
            scored
        )
    )
    report_quality(
        warehouse,
        NAME,
        scored.agg(F.count("*").alias("users"), auc.alias("area_under_roc")),
    )
    return scored.select(*output_cols, "return_probability")
