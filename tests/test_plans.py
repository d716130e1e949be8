"""Physical plans have the shape the design relies on."""

import os

import pytest

from quotewise.plans import jobs


def _analyzed_physical(df) -> str:
    """The physical plan before adaptive re-planning, with scan details in full."""
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(autouse=True)
def full_scan_details(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_history_range_filters_reach_the_scan(spark, sf001):
    plan = _analyzed_physical(jobs.price_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(symbol), IsNotNull(timestamp), EqualTo(symbol,MGX9)" in plan
    assert "GreaterThanOrEqual(timestamp," in plan
    assert "TakeOrderedAndProject" in plan


def test_snapshot_time_filter_reaches_the_scan(spark, sf001):
    plan = _analyzed_physical(jobs.fresh_quotes(spark, sf001))
    assert "GreaterThan(timestamp," in plan and "LessThanOrEqual(timestamp," in plan
    # max_by is aggregated partially before the shuffle.
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _analyzed_physical(jobs.market_bars(spark, sf001))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "created_at" not in schema and "high" not in schema


def test_alert_plans_have_no_cartesian_products(spark, sf001):
    for job in (jobs.first_triggers, jobs.alert_check, jobs.alert_outcomes, jobs.quote_board, jobs.market_summary):
        plan = _analyzed_physical(job(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_alert_check_reads_only_requests_and_ticks_of_living_rules(spark, sf001):
    plan = _analyzed_physical(jobs.alert_check(spark, sf001, as_of="2025-02-10 15:00:00"))
    scans = [line for line in plan.splitlines() if "PushedFilters: [" in line]
    assert scans and all("GreaterThan(created_at,2025-02-09" in line or "GreaterThan(timestamp,2025-02-" in line for line in scans)


def test_indicator_windows_share_one_sort(spark, sf001):
    plan = _analyzed_physical(jobs.enrich_ticks(spark, sf001))
    # Row numbering (one window) plus every indicator frame in one more window pass.
    assert plan.count("Window [") == 3
    assert os.path.basename(sf001) == "sf0.001"
