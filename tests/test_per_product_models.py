"""Test the per-product models against Python and NumPy reference implementations."""

from datetime import timedelta

import numpy as np
import pytest

from shelfcast.models import per_product
from shelfcast.models.seasonality import launch_adjusted_index
from shelfcast.operators.holdout import holdout_span
from tests.awkward_tables import PANEL_START
from tests.support import assert_rows_equal, make_panel_df, run_sql

HOLDOUT_DAYS = 56


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def series(request):
    series_sql = "SELECT stock_code, list(quantity ORDER BY sale_date) FROM demand_panel GROUP BY stock_code"
    return dict(run_sql(series_sql, request.getfixturevalue(request.param)).fetchall())


@pytest.fixture
def panel(spark, series):
    return make_panel_df(spark, series, PANEL_START)


def mean(values):
    return float(np.mean(values))


def test_croston_matches_hand_computed_values(spark):
    panel_df = make_panel_df(
        spark, {"rare": [0, 0, 10, 0, 20, 0, 4], "none": [0, 0, 0, 0, 0, 0, 4]}
    )
    assert_rows_equal(
        per_product.croston(panel_df, holdout_span(panel_df, 1)),
        [("rare", 11.0, 2.9, 11 / 2.9, 4 - 11 / 2.9), ("none", None, None, 0.0, 4.0)],
    )


def test_seasonal_smoothing_matches_reference(panel, series):
    def fit(values, alpha):
        level = mean(values[:7])
        seasonal_offsets = [value - level for value in values[:7]]
        abs_errors = []
        for day, value in enumerate(values[7:], 7):
            abs_errors.append(abs(value - max(level + seasonal_offsets[day % 7], 0)))
            residual = value - level - seasonal_offsets[day % 7]
            level += alpha * residual
            seasonal_offsets[day % 7] += 0.1 * residual
        return (
            round(mean(abs_errors[:-HOLDOUT_DAYS]), 6),
            alpha,
            round(mean(abs_errors[-HOLDOUT_DAYS:]), 6),
        )

    best_fits = {
        code: min(fit(values, alpha) for alpha in (0.05, 0.1, 0.2, 0.4))
        for code, values in series.items()
    }
    expected = [
        (code, alpha, train_mae, holdout_mae)
        for code, (train_mae, alpha, holdout_mae) in best_fits.items()
    ]
    assert_rows_equal(
        per_product.seasonal_smoothing(panel, holdout_span(panel)), expected
    )


def test_ridge_regression_matches_reference(panel, series):
    expected = []
    for code, values in series.items():
        days = range(28, len(values))
        x = np.array(
            [
                [
                    1,
                    values[d - 7],
                    mean(values[d - 28 : d]),
                    (PANEL_START + timedelta(d)).weekday() == 5,
                ]
                for d in days
            ]
        )
        y = np.array(values[28:])
        # Express the L2 penalty as four extra observations, each shrinking one weight toward 0.
        weights = np.linalg.lstsq(
            np.vstack([x[:-HOLDOUT_DAYS], np.eye(4)]),
            np.append(y[:-HOLDOUT_DAYS], [0] * 4),
        )[0]
        holdout_mae = mean(abs(y - np.maximum(x @ weights, 0))[-HOLDOUT_DAYS:])
        expected.append(
            (code, len(days) - HOLDOUT_DAYS, *weights.tolist(), holdout_mae)
        )
    assert_rows_equal(
        per_product.ridge_regression(panel, holdout_span(panel)), expected
    )


@pytest.mark.parametrize(
    "model", [per_product.seasonal_smoothing, per_product.ridge_regression]
)
def test_skips_short_series_and_returns_null_mae_without_holdout_data(spark, model):
    panel_df = make_panel_df(
        spark, {"short": [1] * 7, "ends_early": [2] * 35, "whole": [3] * 50}
    )
    mae_by_product = {
        row.stock_code: row.holdout_mae
        for row in model(panel_df, holdout_span(panel_df, 10)).collect()
    }
    assert mae_by_product == {"ends_early": None, "whole": pytest.approx(0, abs=0.05)}


def test_launch_adjusted_index_matches_reference(spark, series):
    sales = {code: values for code, values in series.items() if code != "constant"}
    quantities = np.array([values for values in sales.values() if any(values)])
    is_active = (quantities.cumsum(axis=1) > 0) & (
        quantities[:, ::-1].cumsum(axis=1)[:, ::-1] > 0
    )
    days = np.flatnonzero(is_active.any(axis=0))
    quantities = quantities[:, days]
    is_active = is_active[:, days]
    factors = np.ones(len(days))
    for _ in range(10):
        levels = quantities.sum(axis=1) / (is_active @ factors)
        factors = quantities.sum(axis=0) / (levels @ is_active)

    dates = [PANEL_START + timedelta(int(day)) for day in days]
    columns = (is_active.sum(axis=0), quantities.sum(axis=0), factors / factors.mean())
    expected = zip(dates, *(values.tolist() for values in columns), strict=True)
    assert_rows_equal(
        launch_adjusted_index(make_panel_df(spark, sales, PANEL_START)), expected
    )
