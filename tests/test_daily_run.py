"""Tests for execution order, retries and restarts of the daily loads."""

from collections import Counter

import pytest

from faultline.plans.daily import DailyRun
from faultline.tables import (
    GOLD_ASSETS,
    GOLD_FACT,
    SILVER_EQUIPMENTS,
    SILVER_LOGS,
    SILVER_RELATION,
    WAREHOUSE_TABLES,
)
from tests.support import SimulatedCrash


def make_mock_loads(calls, failure_counts=None):
    """Build mock loads that record their table in ``calls`` and fail their first ``failure_counts[table]`` attempts."""

    def make_load(table):
        def load(_warehouse):
            calls.append(table)
            if calls.count(table) <= (failure_counts or {}).get(table, 0):
                raise SimulatedCrash(table.name)

        return load

    return {table: make_load(table) for table in reversed(WAREHOUSE_TABLES)}


def run(warehouse, run_id="monday"):
    return DailyRun(warehouse, run_id, retry_delay_seconds=0)


def test_run_retries_twice_and_builds_gold_after_silver(warehouse):
    calls = []
    run(warehouse).execute(make_mock_loads(calls, {SILVER_LOGS: 2}))
    assert [table.layer for table in calls] == ["silver"] * 5 + ["gold"] * 2


def test_third_failure_aborts_run_before_gold_loads(warehouse):
    calls = []
    with pytest.raises(SimulatedCrash):
        run(warehouse).execute(make_mock_loads(calls, {SILVER_RELATION: 3}))
    assert Counter(calls) == {SILVER_RELATION: 3, SILVER_LOGS: 1, SILVER_EQUIPMENTS: 1}


def test_restart_skips_completed_loads_and_new_run_reloads_all_tables(warehouse):
    with pytest.raises(SimulatedCrash):
        run(warehouse).execute(make_mock_loads([], {GOLD_FACT: 3}))

    calls = []
    run(warehouse).execute(make_mock_loads(calls))
    assert calls == [GOLD_FACT]
    assert [
        run(warehouse).finished_attempt(table)
        for table in (SILVER_LOGS, GOLD_ASSETS, GOLD_FACT)
    ] == [1, 1, 2]

    run(warehouse, "tuesday").execute(make_mock_loads(calls))
    assert set(calls[1:]) == set(WAREHOUSE_TABLES)
