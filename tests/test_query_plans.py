"""Test physical plan properties that affect query scalability."""

import re

import pytest

from shelfcast.queries.catalog import discover_queries


@pytest.fixture
def plan_of(spark, small_dir, spark_settings, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(name):
        discover_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions",
        "weekly_demand",
        "feature_table",
        "seasonal_scale",
        "product_autocorrelation",
        "best_baseline_per_product",
        "recursive_forecast",
        "croston_forecast",
        "seasonal_smoothing_forecast",
        "per_product_regression",
    ],
)
def test_plan_has_single_shuffle(plan_of, name):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(name), re.MULTILINE)) == 1


def test_cleaning_filters_are_pushed_down_and_unused_columns_pruned(plan_of):
    plan = plan_of("weekly_demand")
    pushed_filters = re.search(r"PushedFilters: .*", plan).group()
    assert "GreaterThan(quantity,0)" in pushed_filters
    assert "GreaterThan(price,0.0)" in pushed_filters
    assert "description" not in plan


@pytest.mark.parametrize(
    "name", ["best_baseline_per_product", "forecast_coverage_audit"]
)
def test_date_filter_is_pushed_down_to_every_scan(plan_of, name):
    scans = re.findall(r"PushedFilters: .*", plan_of(name))
    assert scans
    assert all("GreaterThanOrEqual(sale_date" in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["abc_classes", "rfm_scores", "source_period_comparison"]
)
def test_cumulative_windows_are_partitioned_by_range(plan_of, name):
    window_specs = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe\((.*?)\)\)", plan_of(name)
    )
    cumulative_window_keys = [
        keys for keys, bounds in window_specs if "currentrow" in bounds
    ]
    assert cumulative_window_keys
    assert all("_range" in keys for keys in cumulative_window_keys)


def test_daily_panel_fills_missing_dates_without_join(plan_of):
    assert "Join" not in plan_of("daily_panel")
