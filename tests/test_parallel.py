"""Tests for running steps concurrently."""

import time
from threading import Barrier

import pytest

from visitloom.parallel import run_concurrently


def test_steps_run_concurrently_and_preserve_result_order_and_scheduler_pool(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count(), sc.getLocalProperty(
            "spark.scheduler.pool"
        )

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        results = run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2))
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert results == [(5, "nightly"), (2, "nightly")]
    assert run_concurrently(spark) == []


def test_exception_is_raised_only_after_other_steps_complete(spark):
    completed = []

    def run_slow_step():
        time.sleep(0.3)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed
