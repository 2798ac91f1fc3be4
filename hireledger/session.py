"""Spark session helpers, tuning settings and concurrent execution of Spark actions."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TuningSetting:
    """A size setting configurable with `--conf`. It affects how work is split across tasks, never the results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


HOT_KEY_ROWS = TuningSetting("spark.hireledger.hotKeyRows", 20_000)
LARGE_UPLOAD_BYTES = TuningSetting("spark.hireledger.largeUploadBytes", 2**20)
EDGES_PER_TASK = TuningSetting("spark.hireledger.edgesPerTask", 250_000)
LINKS_PER_TASK = TuningSetting("spark.hireledger.linksPerTask", 10_000)
LOCATIONS_PER_TASK = TuningSetting("spark.hireledger.locationsPerTask", 1_000)

_settings_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session for a CLI run. Master, memory and catalog come from `spark-submit`."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | dict(settings or {}))
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config of `spark` to a new session and apply `settings` without affecting queries in `spark`."""
    cloned_session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - cloned_session.conf.getAll.items()
    for key, value in [*inherited_settings, *settings.items()]:
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily apply session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for settings that are unset in the session.

    A lock is held throughout so threads cannot revert each other's settings. Keep the block short.
    """
    with _settings_lock:
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        with configured(spark, missing_settings):
            yield


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    All actions run to completion even if one fails. The first failure in argument order is then raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
