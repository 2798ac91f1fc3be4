"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hireledger.session import configured
from hireledger.storage.files import StoragePath

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str = "output") -> str:
    """Return a unique path under the shared scratch root."""
    return f"{shared_root(spark)}/hireledger-{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables staged inside the block on exit, so they do not accumulate in long-running sessions."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` to a scratch table and read it back. It lasts until the `scratch_scope` or application ends.

    This truncates the lineage and tolerates executor loss. Unlike a cache or checkpoint, it supports
    downstream column pruning and gives Spark accurate size statistics for choosing broadcast joins.
    `compression` overrides the session's codec for this table only.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "stage")
    delete_folder = StoragePath(spark, folder).create_temporary_folder()
    if (cleanup := _scope.get()) is not None:
        cleanup.callback(delete_folder)
    options = {"compression": compression} if compression else {}
    rows.write.options(**options).mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage the rows and count them during the write. If `condition` is given, count only matching rows."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    staged_df = stage(rows.observe(observation, count_expr.alias("rows")))
    return staged_df, observation.get["rows"]


def stage_compactly(rows: DataFrame) -> DataFrame:
    """Stage the rows with zstd compression and immediate shuffle file cleanup to reduce disk usage.

    Spark otherwise keeps shuffle files until garbage collection runs.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with configured(rows.sparkSession, settings):
        return stage(rows)


def stage_result(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute_fn` with `stage_compactly`, then delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(stage_compactly, compute_fn())
