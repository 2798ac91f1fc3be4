"""Stratified sampling of rentals for manual inspection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.operators.rows import top_n_per_key
from hireledger.operators.skew import skewed_join
from hireledger.storage.scratch import stage


def stratified_sample(
    df: DataFrame, stratum_column: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `size` distinct rows per stratum, including null, and add the stratum's distinct row count.

    Selects the rows with the lowest seeded hashes, so sampling is uniform within a stratum and independent
    of row order and partitioning. A log-scale histogram of the hashes gives an upper bound on the selected
    values, so that only a few rows per stratum need to be sorted.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        F.lit(seed), *df.columns, *(F.col(column).isNull() for column in df.columns)
    )
    sort_key = F.shiftrightunsigned(row_hash, 1)
    magnitude = F.floor(F.log1p(sort_key)).alias("_magnitude")
    null_safe_key = F.coalesce(F.concat(F.lit("="), stratum_column), F.lit("")).alias(
        "_stratum"
    )

    stratum_window = Window.partitionBy("_stratum")
    count = F.col("count")
    histogram = df.distinct().groupBy(null_safe_key, magnitude).count()
    histogram = histogram.withColumn(
        "_lower", F.sum(count).over(stratum_window.orderBy("_magnitude")) - count
    )
    stratum_stats = histogram.groupBy("_stratum").agg(
        F.sum(count).alias("stratum_rows"),
        F.max(F.when(F.col("_lower") < size, F.col("_magnitude"))).alias("_highest"),
    )
    candidates = skewed_join(
        df.select("*", null_safe_key), stage(stratum_stats), "_stratum"
    )
    candidates = candidates.filter(magnitude <= F.col("_highest")).distinct()
    sample = top_n_per_key(
        candidates, [stratum_column], [sort_key, *map(F.col, df.columns)], size, "_rank"
    )
    return sample.select(*df.columns, "stratum_rows")
