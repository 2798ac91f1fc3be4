"""Cache DataFrames for reuse across actions. Partitions lost with an executor are recomputed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from hireledger.session import with_defaults

# Let AQE coalesce cached shuffle partitions. Otherwise each one, however small, would be written as a file.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Persist the DataFrames in memory or on disk, and unpersist them on exit."""
    try:
        for df in tables:
            with with_defaults(df.sparkSession, _ADAPTIVE_CACHE_CONF):
                df.persist()
        yield
    finally:
        for df in reversed(tables):
            df.unpersist()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for the duration of the block.

    Spark then plans with its actual size, and can broadcast a small batch instead of shuffling the
    large table it is joined to.
    """
    with cached(rows):
        rows.count()
        yield rows
