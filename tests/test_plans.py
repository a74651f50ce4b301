"""Reports over a window read only that window, and repeated logs are removed after the lookups."""

from __future__ import annotations

import re

import pytest

from fillflow.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.top_markets_24h, jobs.hourly_trend, jobs.token_trailing_activity, jobs.trader_trailing_activity,
    jobs.platform_trailing_activity, jobs.market_alerts,
])
def test_both_window_bounds_reach_the_scan(spark, smallest, job):
    plan = job(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    scans = [s for s in re.findall(r"PushedFilters: \[(.*?), ReadSchema", plan) if "timestamp" in s]
    assert scans
    for filters in scans:
        assert "GreaterThanOrEqual(timestamp" in filters and re.search(r"LessThan(OrEqual)?\(timestamp", filters)


def test_layouts_are_joined_before_repeated_logs_are_removed(spark, smallest):
    lines = _plan(jobs.fills_of(spark, smallest)).splitlines()
    aggregate = next(i for i, line in enumerate(lines) if "Aggregate" in line)
    assert not any("Join" in line for line in lines[:aggregate])
    assert sum("Join" in line for line in lines[aggregate:]) == 2
