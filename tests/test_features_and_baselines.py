from datetime import date, timedelta

import pytest

from shelfcast.errors import SplitError
from shelfcast.functions.history import HISTORY_FEATURES
from shelfcast.models.horizon import weekly_mean_forecast
from shelfcast.operators import baselines
from shelfcast.operators.features import feature_table, build_features_for_span
from shelfcast.operators.holdout import holdout_span, require_time_order, time_split
from shelfcast.schemas import SHOP_CLOSURES
from tests.support import (
    FRIDAY,
    assert_rows_equal,
    column_values,
    make_df,
    make_panel_df,
)


def make_trending_demand(base_qty, num_days=21):
    """Return a daily demand series that starts on a Friday, increases by one per day and is zero on Saturdays."""
    return [0 if day % 7 == 1 else base_qty + day for day in range(num_days)]


@pytest.fixture
def three_weeks(spark):
    return make_panel_df(
        spark, {"small": make_trending_demand(10), "large": make_trending_demand(100)}
    )


def test_time_split_holds_out_last_days_for_all_products(three_weeks):
    holdout = holdout_span(three_weeks, 7)
    train_dates, test_dates = (
        column_values(df, "sale_date") for df in time_split(three_weeks, holdout)
    )
    assert holdout.first == date(2010, 1, 15)
    assert (len(train_dates), len(test_dates), len(set(test_dates))) == (28, 14, 7)
    assert max(train_dates) < min(test_dates)


@pytest.mark.parametrize("days", [0, 21, 56])
def test_time_split_rejects_empty_train_or_test_set(three_weeks, days):
    with pytest.raises(SplitError):
        time_split(three_weeks, holdout_span(three_weeks, days))


def test_rejects_overlapping_train_and_test_dates(three_weeks):
    sale_date = three_weeks.sale_date
    with pytest.raises(SplitError, match="2010-01-10"):
        require_time_order(
            three_weeks.filter(sale_date <= date(2010, 1, 10)),
            three_weeks.filter(sale_date >= date(2010, 1, 10)),
        )


def test_seasonal_naive_repeats_previous_week_including_saturday_zeros(three_weeks):
    forecasts = baselines.seasonal_naive(three_weeks).filter("stock_code = 'small'")
    assert (
        column_values(forecasts, "pred_baseline")
        == [None] * 7 + make_trending_demand(10)[:14]
    )


def test_seasonal_scale_uses_training_rows_only(spark):
    panel = make_panel_df(
        spark, {"ramp": [*range(1, 10), 500], "flat": [4] * 9 + [500]}
    )
    scales = baselines.seasonal_scale(panel, holdout_span(panel, 1))
    assert_rows_equal(scales, [("ramp", 9, 7.0, True), ("flat", 9, 0.0, False)])
    assert_rows_equal(
        baselines.seasonal_scale(panel, holdout_span(panel, 3)).drop("stock_code"),
        [(7, None, False)] * 2,
    )


def test_computes_calendar_rolling_and_lag_features(three_weeks):
    rows = {
        row.sale_date.day: row
        for row in feature_table(three_weeks).filter("stock_code = 'small'").collect()
    }
    assert (
        rows[2].dayofweek,
        rows[2].is_saturday,
        rows[2].weekofyear,
        rows[2].is_december,
    ) == (5, 1, 53, 0)
    assert (rows[7].roll_mean_7, rows[8].roll_mean_7) == (None, 80 / 7)
    assert (rows[15].lag_1, rows[15].lag_7, rows[15].lag_14, rows[15].lag_28) == (
        23,
        17,
        10,
        None,
    )


def test_features_have_no_leakage_from_future_or_other_products(spark):
    def build_features_to_day_35(series):
        features = feature_table(make_panel_df(spark, series)).filter(
            "stock_code = 'b'"
        )
        return features.filter(features.sale_date <= FRIDAY + timedelta(35)).select(
            "sale_date", *HISTORY_FEATURES
        )

    perturbed_series = {"a": [999] * 45, "b": make_trending_demand(5, 35) + [999] * 10}
    assert_rows_equal(
        build_features_to_day_35(perturbed_series),
        build_features_to_day_35({"b": make_trending_demand(5, 45)}),
    )


def test_span_features_match_full_feature_table(spark):
    panel = make_panel_df(spark, {"a": make_trending_demand(5, 60)})
    span = holdout_span(panel, 9)
    assert_rows_equal(
        build_features_for_span(panel, span), feature_table(panel).filter(span.covers())
    )


def test_open_day_baseline_skips_consecutive_closures(spark):
    closures = [{"closed_date": FRIDAY + timedelta(offset)} for offset in (7, 14, 14)]
    result = baselines.open_day_baseline(
        make_panel_df(spark, {"a": make_trending_demand(10, 22)}),
        make_df(spark, closures, SHOP_CLOSURES),
    )
    assert column_values(result, "pred_qty")[::7] == [None, 0, 0, 10]
    assert column_values(result, "source_date")[::7] == [None, None, None, FRIDAY]


def test_best_baseline_selection_excludes_holdout(spark):
    panel = make_panel_df(spark, {"weekly": [1, 0, 9, 4, 4, 2, 7] * 5 + [3] * 7})
    best = baselines.best_baseline_per_product(panel, holdout_span(panel, 7)).first()
    assert (best.method, best.validation_mae, best.holdout_mae) == (
        "lag_7",
        0,
        best.baseline_mae,
    )


def test_weekly_mean_forecast_is_recursive_and_treats_missing_days_as_zero(spark):
    forecasts = weekly_mean_forecast(make_panel_df(spark, {"a": [27]}), horizon=21)
    assert column_values(forecasts, "pred_qty", "horizon") == [0] * 6 + [9] + [
        0
    ] * 6 + [12] + [0] * 6 + [7]
