from datetime import datetime, timedelta

import pytest

from shelfcast.operators import evaluation, forecast_log
from shelfcast.operators.holdout import holdout_span
from shelfcast.schemas import FORECAST_LOG
from tests.support import FRIDAY, NAN, assert_rows_equal, make_df, make_panel_df


def make_scored_df(spark, **series):
    """Build a scored holdout DataFrame from per-product (actual, baseline, model) tuples, with a MASE scale of 7."""
    records = [
        dict(
            zip(
                evaluation.SCORED_HOLDOUT,
                (code, FRIDAY + timedelta(day), *values, 7),
                strict=True,
            )
        )
        for code, daily_values in series.items()
        for day, values in enumerate(daily_values)
    ]
    return make_df(spark, records, evaluation.SCORED_HOLDOUT)


def test_per_series_metrics_computes_mae_mase_and_improvement(spark):
    scored = make_scored_df(
        spark,
        exact=[(10, 3, 10), (10, 17, 10)],
        better=[(100, 0, 25)],
        unbeatable=[(5, 5, 12)],
    )
    assert_rows_equal(
        evaluation.per_series_metrics(scored),
        [
            ("exact", 2, 7.0, 0.0, 1.0, 0.0, 100.0),
            ("better", 1, 100.0, 75.0, 100 / 7, 75 / 7, 25.0),
            ("unbeatable", 1, 0.0, 7.0, 0.0, 1.0, None),
        ],
    )


def test_pooled_error_is_null_when_forecast_is_missing(spark):
    assert_rows_equal(
        evaluation.pooled_accuracy(make_scored_df(spark, a=[(1, 2, 1), (1, 2, None)])),
        [(2, 1.0, None, None)],
    )


def test_null_improvement_is_excluded_from_wins_and_median_and_ranks_last(spark):
    metrics = evaluation.per_series_metrics(
        make_scored_df(spark, win=[(4, 0, 2)], loss=[(4, 2, 0)], undefined=[(4, 4, 4)])
    )
    summary = evaluation.series_summary(metrics).first()
    assert (summary.series_win_rate, summary.median_series_improvement_pct) == (
        pytest.approx(1 / 3),
        -25,
    )
    assert_rows_equal(
        evaluation.best_and_worst(metrics, best=2, worst=2).select(
            "side", "rnk", "stock_code"
        ),
        [
            ("best", 1, "win"),
            ("best", 2, "loss"),
            ("worst", 2, "loss"),
            ("worst", 3, "undefined"),
        ],
    )


def test_series_without_positive_scale_are_not_scored(spark):
    panel = make_panel_df(
        spark, {"ramp": range(1, 12), "flat": [4] * 9 + [8, 8], "new": [0] * 9 + [6, 6]}
    )
    forecasts = panel.withColumnRenamed("quantity", "pred_model")
    result = evaluation.scored_holdout(panel, forecasts, holdout_span(panel, 2))
    assert_rows_equal(
        result.drop("sale_date"),
        [("ramp", 10.0, 3.0, 10.0, 7.0), ("ramp", 11.0, 4.0, 11.0, 7.0)],
    )


def test_selects_latest_valid_forecast(spark):
    entries = [
        (9, 1, 50.0),
        (3, 2, 60.0),
        (4, 2, -7.0),
        (4, 2, -7.0),
        (5, 3, NAN),
        (6, 4, None),
    ]
    records = [
        dict(
            zip(
                FORECAST_LOG,
                (forecast_id, "a", FRIDAY, datetime(2009, 12, day), pred_qty),
                strict=True,
            )
        )
        for forecast_id, day, pred_qty in entries
    ]
    latest_forecasts = forecast_log.get_latest_forecasts(
        forecast_log.select_valid_forecasts(make_df(spark, records, FORECAST_LOG))
    )
    assert_rows_equal(
        latest_forecasts, [("a", FRIDAY, 4, datetime(2009, 12, 2), 0.0, 3)]
    )
