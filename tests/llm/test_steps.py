"""Session overrides apply while any step is running and are reverted after the last one exits."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from feeledger.llm.steps import stored_result

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_concurrent_steps_keep_overrides_then_restore_session_settings(spark):
    original = spark.conf.get(MAX_BATCH_BYTES_SETTING, None)
    observed = []
    first_started = Event()
    second_started = Event()
    first_finished = Event()

    @stored_result
    def step(df, started: Event, can_finish: Event):
        started.set()
        assert can_finish.wait(120)
        observed.append(spark.conf.get(MAX_BATCH_BYTES_SETTING))
        return df

    with ThreadPoolExecutor(2) as pool:
        first = pool.submit(step, spark.range(1), first_started, second_started)
        assert first_started.wait(120)
        second = pool.submit(step, spark.range(2), second_started, first_finished)
        first.result()
        first_finished.set()
        assert second.result().count() == 2
    assert (
        observed == ["8m", "8m"]
        and spark.conf.get(MAX_BATCH_BYTES_SETTING, None) == original
    )


def test_failed_step_restores_session_settings(spark):
    original = spark.conf.get(MAX_BATCH_BYTES_SETTING, None)
    with pytest.raises(ZeroDivisionError):
        stored_result(lambda df: 1 / 0)(spark.range(1))
    assert spark.conf.get(MAX_BATCH_BYTES_SETTING, None) == original
