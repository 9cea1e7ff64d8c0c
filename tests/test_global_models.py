"""Tests for holdout accuracy and data leakage in the global models."""

import numpy as np
import pytest
from shelfcast.models.horizon import weekly_mean_forecast
from shelfcast.operators.features import feature_table
from shelfcast.operators.holdout import holdout_span
from shelfcast.queries import features, models
from shelfcast.queries.catalog import render_sql
from shelfcast.queries.inputs import load_panel
from shelfcast.sources.readers import table_path
from tests.support import assert_rows_equal, make_panel_df, run_sql


def is_saturday(pdf):
    return pdf.sale_date.map(lambda day: day.weekday() == 5)


def test_model_beats_baseline_and_learns_saturday_closure(spark, medium_dir):
    summary = models.evaluate_forecasts(spark, medium_dir).first()
    num_scorable = (
        run_sql(render_sql("seasonal_scale"), medium_dir).df().is_scorable.sum()
    )
    assert (summary.n_series, summary.n_test_points) == (
        num_scorable,
        num_scorable * 56,
    )
    assert summary.pooled_improvement_pct > 20
    assert summary.series_win_rate > 0.85
    assert summary.mean_mase_model < summary.mean_mase_baseline
    assert summary.saturday_mae_model < summary.nonsat_mae_model / 20


def test_end_to_end_forecast_beats_baseline_for_most_top_products(spark, medium_dir):
    scored = models.transactions_to_forecast(spark, medium_dir).toPandas()
    mae = (
        scored[["pred_baseline", "pred_model"]]
        .sub(scored.y_true, axis=0)
        .abs()
        .groupby(scored.stock_code)
        .mean()
    )
    assert (mae.pred_model < mae.pred_baseline).mean() > 0.7
    assert scored.pred_model.sum() > 0.25 * scored.y_true.sum()


def test_p90_forecast_is_calibrated_and_beats_historical_quantile(spark, medium_dir):
    forecasts = models.quantile_forecast(spark, medium_dir).toPandas()

    def pinball_loss(y_pred):
        return np.maximum(
            0.9 * (forecasts.y_true - y_pred), 0.1 * (y_pred - forecasts.y_true)
        ).mean()

    assert 0.85 < (forecasts.y_true <= forecasts.pred_p90).mean() < 0.95
    assert pinball_loss(forecasts.pred_p90) < 0.8 * pinball_loss(forecasts.naive_p90)
    training_rows_sql = f"({render_sql('aged_features')}) WHERE age >= 56"
    naive_p90_sql = f"SELECT stock_code, quantile_disc(quantity, 0.9) FROM {training_rows_sql} GROUP BY stock_code"
    assert_rows_equal(
        set(zip(forecasts.stock_code, forecasts.naive_p90, strict=True)),
        run_sql(naive_p90_sql, medium_dir).fetchall(),
    )


def test_sale_probability_beats_training_rate_on_brier_score(spark, medium_dir):
    scored = models.sale_probability(spark, medium_dir).toPandas()
    assert scored.p_sale.between(0, 1).all()
    assert ((scored.p_sale - scored.sold) ** 2).mean() < 0.7 * (
        (scored.train_rate - scored.sold) ** 2
    ).mean()
    assert scored.p_sale[is_saturday(scored)].mean() < 0.05


def test_future_forecast_beats_seasonal_naive_on_eight_week_holdout(
    spark, medium_dir, tmp_path
):
    panel = load_panel(spark, medium_dir)
    panel.filter(holdout_span(panel).follows()).write.parquet(
        table_path(str(tmp_path), "demand_panel")
    )
    forecasts = models.boosted_future_forecast(spark, str(tmp_path))

    actuals = (
        panel.toPandas()
        .pivot(index="stock_code", columns="sale_date", values="quantity")
        .to_numpy()
    )
    y_pred = (
        forecasts.toPandas()
        .pivot(index="stock_code", columns="horizon", values="pred_model")
        .to_numpy()
    )
    y_true = actuals[:, -56:]
    y_naive = np.tile(actuals[:, -63:-56], 8)
    for horizon in (14, 56):
        assert (
            abs(y_true - y_pred)[:, :horizon].mean()
            < 0.9 * abs(y_true - y_naive)[:, :horizon].mean()
        )


def test_forecast_is_zero_for_product_without_recent_rows(spark):
    forecasts = weekly_mean_forecast(
        make_panel_df(spark, {"current": [3] * 40, "ended": [9] * 5})
    )
    assert_rows_equal(
        forecasts.groupBy("stock_code", "pred_qty").count(),
        [("current", 3.0, 56), ("ended", 0.0, 56)],
    )
