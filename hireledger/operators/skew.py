"""Detect hot keys that have too many rows for one task, and distribute them across tasks.

Aggregating before a join or window is the preferred way to mitigate skew. This module is for
transformations that must keep every row.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import has
from hireledger.operators.rows import estimate_size_bytes, get_input_bytes, union_all
from hireledger.session import HOT_KEY_ROWS, get_shuffle_partitions

_SAMPLED_ROWS_PER_HOT_KEY = 200
_MIN_HOT_SHARE = 1e-4
_LARGE_INPUT_BYTES = 2**30
_MIN_SALTS = 64


@dataclass(frozen=True)
class HotKeys:
    """The most frequent `values` of a key `column`.

    The values only determine a row's execution path; results are the same whichever keys are listed. A key
    too rare to be listed either has less than 0.01% of the rows or fits in one task.
    """

    column: str
    values: tuple = ()

    @classmethod
    def find(cls, column: str, *dfs: DataFrame) -> "HotKeys":
        """Sample the key column to estimate which keys exceed `spark.hireledger.hotKeyRows`.

        For large inputs, a hot key must also exceed half a shuffle partition and 0.01% of the rows.
        This bounds both the sample size and the number of hot keys, regardless of input size.
        """
        spark = dfs[0].sparkSession
        keys = union_all(df.select(column) for df in dfs)
        threshold = HOT_KEY_ROWS.get(spark)
        if get_input_bytes(keys) > _LARGE_INPUT_BYTES:
            threshold = max(
                threshold,
                max(0.5 / get_shuffle_partitions(spark), _MIN_HOT_SHARE) * keys.count(),
            )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        counts = (
            keys.sample(fraction, seed=0).filter(has(column)).groupBy(column).count()
        )
        hot_key_counts = counts.filter(F.col("count") > threshold * fraction).orderBy(
            F.desc("count")
        )
        return cls(
            column,
            tuple(
                row[column] for row in hot_key_counts.take(round(1 / _MIN_HOT_SHARE))
            ),
        )

    @property
    def is_hot(self) -> Column:
        return F.col(self.column).isin(*self.values) if self.values else F.lit(False)

    def apply(
        self, transform: Callable[[DataFrame, "HotKeys"], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Apply a per-key transformation to regular and hot keys separately, then union the results.

        `transform` must process each non-null key independently and is passed the hot keys in its input.
        Regular rows are pre-partitioned by key so that all its aggregations and windows share one shuffle.
        It is responsible for slicing the hot-key rows itself.
        """
        regular_result = transform(
            df.filter(~self.is_hot).repartition(self.column), HotKeys(self.column)
        )
        return (
            regular_result.unionByName(transform(df.filter(self.is_hot), self))
            if self.values
            else regular_result
        )

    def sliceable(self, df: DataFrame) -> DataFrame:
        """Deduplicate on the hot-key path only, since range partitioning cannot split identical rows.

        Use this only for transformations whose result is unaffected by duplicates.
        """
        return df.distinct() if self.values else df

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, left semi or left anti join on the key, salting hot and null keys.

        The salt is derived from the source partition id, which also spreads identical rows and is stable
        across task retries. Only lookup rows with hot keys are replicated for each salt.
        """
        drops_null_keys = how in ("inner", "left_semi")
        if drops_null_keys and not self.values:
            return _join_preserving_column_order(df, lookup, [self.column], how)
        num_salts = max(_MIN_SALTS, get_shuffle_partitions(df.sparkSession))
        needs_salt = self.is_hot | F.col(self.column).isNull()
        salt = F.when(needs_salt, F.spark_partition_id() % num_salts).otherwise(0)
        lookup_salts = F.explode(
            F.sequence(F.lit(0), F.when(self.is_hot, num_salts - 1).otherwise(0))
        )
        salted_df = df.withColumn("_salt", salt)
        salted_lookup = lookup.withColumn("_salt", lookup_salts)
        return _join_preserving_column_order(
            salted_df, salted_lookup, [self.column, "_salt"], how
        ).drop("_salt")


def skewed_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join key may be arbitrarily skewed, to a `lookup` of any size.

    A lookup within Spark's broadcast threshold is broadcast to avoid a shuffle. Otherwise, hot keys are
    detected and salted. If `df` is expensive to compute, pass its source table as `keys_from` to sample
    that instead.
    """
    if fits_broadcast_threshold(lookup):
        # Without the hint, adaptive query execution may still choose a shuffle join on the unsalted keys.
        return _join_preserving_column_order(df, F.broadcast(lookup), [key], how)
    return HotKeys.find(key, df if keys_from is None else keys_from).join(
        df, lookup, how
    )


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Whether the planner's estimate of the table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _join_preserving_column_order(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    joined = df.join(lookup, keys, how)
    return joined.select(*df.columns, *joined.columns[len(df.columns) :])
