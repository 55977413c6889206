"""Downtime and in-service capacity over time on invented machine histories."""

from __future__ import annotations

import pytest

from tracelens.operators.capacity import (
    TRACE_WINDOW_END_US, TRACE_WINDOW_START_US, capacity_timeline, downtime_capacity_loss,
)
from tracelens.sources.schemas import MACHINE_EVENTS

H = 3_600_000_000
S = TRACE_WINDOW_START_US


def _events(spark, rows):
    return spark.createDataFrame(rows, MACHINE_EVENTS)


def test_downtime_weighted_by_duration(spark):
    # Machine 1 (0.5 cpu) is out for two hours; machine 2 (1.0) never leaves.
    # A repeated REMOVE row and time 0 (before the window) must not matter.
    rows = [
        (0, 1, 0, "p", 0.5, 0.25),
        (S + 1 * H, 1, 1, "p", 0.5, 0.25),
        (S + 1 * H, 1, 1, "p", 0.5, 0.25),
        (S + 3 * H, 1, 0, "p", 0.5, 0.25),
        (0, 2, 0, "p", 1.0, 1.0),
    ]
    r = downtime_capacity_loss(_events(spark, rows)).first()
    hours = (TRACE_WINDOW_END_US - S) / H
    assert r.cpu_hours_lost == pytest.approx(1.0)
    assert r.cpu_capacity_hours == pytest.approx(1.5 * hours)
    assert r.cpu_loss_share == pytest.approx(1.0 / (1.5 * hours))
    assert r.memory_hours_lost == pytest.approx(0.5)
    assert r.machine_hours_down == pytest.approx(2.0)


def test_machine_that_never_returns(spark):
    rows = [(0, 7, 0, "p", 0.25, 0.5), (S + 10 * H, 7, 1, "p", 0.25, 0.5)]
    r = downtime_capacity_loss(_events(spark, rows)).first()
    hours = (TRACE_WINDOW_END_US - S) / H
    assert r.cpu_hours_lost == pytest.approx(0.25 * (hours - 10))


def test_capacity_timeline(spark):
    rows = [
        (0, 1, 0, "p", 0.5, 0.25),
        (0, 2, 0, "p", 1.0, None),
        (S + 2 * H + 5, 1, 1, "p", 0.5, 0.25),
        (S + 2 * H + 5, 1, 1, "p", 0.5, 0.25),
        (S + 5 * H, 1, 0, "p", None, None),
        (S + 5 * H + 1, 2, 2, "p", 0.5, 0.5),
    ]
    got = [tuple(r) for r in capacity_timeline(_events(spark, rows)).orderBy("hour").collect()]
    first_hour = S // H
    assert got == [
        (first_hour, 2, 1.5, 0.25, 2),
        (first_hour + 2, 1, 1.0, 0.0, 2),
        (first_hour + 5, 2, 1.0, 0.75, 2),
    ]
