from functools import partial
from time import sleep

import pytest

from hireledger.session import (
    configured,
    run_concurrently,
    clone_session,
    with_defaults,
)

CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def test_defaults_do_not_override_explicit_session_conf(spark):
    with configured(spark, {CACHED_PLAN_PARTITIONING_KEY: "false"}), with_defaults(
        spark, {CACHED_PLAN_PARTITIONING_KEY: "true"}
    ):
        assert spark.conf.get(CACHED_PLAN_PARTITIONING_KEY) == "false"


def test_defaults_stay_set_until_last_thread_exits(spark):
    def read_conf_after_delay(seconds):
        with with_defaults(spark, {CACHED_PLAN_PARTITIONING_KEY: "true"}):
            sleep(seconds)
            return spark.conf.get(CACHED_PLAN_PARTITIONING_KEY)

    assert (
        run_concurrently(
            spark, *(partial(read_conf_after_delay, n / 20) for n in range(1, 5))
        )
        == ["true"] * 4
    )
    assert spark.conf.get(CACHED_PLAN_PARTITIONING_KEY, None) is None


def test_cloned_session_inherits_conf_without_modifying_original(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        clone = clone_session(spark, {CACHED_PLAN_PARTITIONING_KEY: "true"})
    assert (
        clone.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get(CACHED_PLAN_PARTITIONING_KEY, None),
    ) == ("3", None)


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
