"""Test that a failure in one parallel step cancels the others."""

from __future__ import annotations

import pytest

from ledgerwatch.session import run_in_parallel


def test_failed_step_cancels_other_parallel_jobs(spark):
    finished = []

    def slow_step() -> None:
        for _ in range(10):
            spark.range(1).selectExpr(
                "java_method('java.lang.Thread', 'sleep', 1000L)"
            ).collect()
        finished.append(True)

    def failing_step() -> None:
        raise OSError("the disk is full")

    with pytest.raises(OSError, match="the disk is full"):
        run_in_parallel(
            spark,
            [slow_step, lambda: run_in_parallel(spark, [slow_step]), failing_step],
        )
    assert not finished
    assert run_in_parallel(spark, [spark.range(2).count, spark.range(1).count]) == [
        2,
        1,
    ]
