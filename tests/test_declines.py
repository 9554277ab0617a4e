"""Alerts for unrecovered declines: arrival in any order, restarts, late corrections."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import Row
from refusalscope.streaming import declines

START = datetime(2025, 3, 1, 12)


class CountedState:
    """Stands in for Spark's handle and its one state value, and counts the calls."""

    def __init__(self) -> None:
        self.calls, self.value, self.timers = 0, None, []

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value) -> None:
        self.calls, self.value = self.calls + 1, value

    def registerTimer(self, at) -> None:
        self.calls += 1
        self.timers.append(at)

    def getCurrentWatermarkInMs(self) -> int:
        return 2 * 3_600_000


def test_state_calls_do_not_grow_with_the_orders():
    state, waiting = CountedState(), declines.WaitForRecovery(hours=1)
    waiting.init(state)
    rows = [Row(id_pedido=f"order {i}", approved_at=None, declined_at=i, amount=1.0) for i in range(1000)]
    assert list(waiting.handleInputRows((0,), iter(rows), state)) == []
    assert len(list(waiting.handleExpiredTimer((0,), state, None))) == 1000
    assert state.calls <= 6 and state.timers == [3_600_001]
