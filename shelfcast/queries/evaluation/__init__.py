"""Evaluation of logged forecasts against the seasonal-naive baseline on the panel's last 56 days."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import evaluation, forecast_log
from shelfcast.operators.spans import Span
from shelfcast.plans import forecasting
from shelfcast.queries.inputs import load_panel_and_holdout, load_panel
from shelfcast.runtime import materialize, new_work_dir
from shelfcast.sources.readers import read_table, table_path
from shelfcast.sources.sinks import write_table


def clip_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged forecasts with a valid numeric value, clipping negatives to 0."""
    return forecast_log.select_valid_forecasts(_load_forecast_log(spark, data_dir))


def scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join actuals, baseline, latest logged forecasts and MASE scale into the input table for all metrics."""
    return _score_logged_forecasts(
        spark, data_dir, *load_panel_and_holdout(spark, data_dir)
    )


def pooled_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the baseline and logged forecasts over all scored rows."""
    return evaluation.pooled_accuracy(scored_holdout(spark, data_dir)).drop(
        "improvement_pct"
    )


def improvement_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logged forecasts' percentage reduction in pooled MAE relative to the baseline."""
    return evaluation.pooled_accuracy(scored_holdout(spark, data_dir)).select(
        "improvement_pct"
    )


def per_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report MAE, MASE and improvement for every product."""
    return evaluation.per_series_metrics(scored_holdout(spark, data_dir))


def mase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's baseline and model MASE, which is comparable across sales volumes."""
    return per_series_metrics(spark, data_dir).select(
        "stock_code", "mase_baseline", "mase_model"
    )


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-product metrics as JSON and read them back."""
    return write_table(
        per_series_metrics(spark, data_dir), new_work_dir(spark, "metrics"), "json"
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate, median improvement and mean MASE across products."""
    return evaluation.series_summary(materialize(per_series_metrics(spark, data_dir)))


def best_worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom three products by improvement."""
    return evaluation.best_and_worst(materialize(per_series_metrics(spark, data_dir)))


def closed_day_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down accuracy by Saturdays, announced closures and open days."""
    closures = read_table(spark, data_dir, "shop_closures")
    return evaluation.closed_day_errors(scored_holdout(spark, data_dir), closures)


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 19 evaluation summary metrics without writing a report."""
    panel, holdout = load_panel_and_holdout(spark, data_dir)
    scored = materialize(_score_logged_forecasts(spark, data_dir, panel, holdout))
    return evaluation.evaluation_summary(
        scored, evaluation.per_series_metrics(scored), holdout
    )


def evaluate_logged_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full evaluation report for the logged forecasts and return its summary."""
    panel_path = table_path(data_dir, "demand_panel")
    log_path = table_path(data_dir, "forecast_log")
    return forecasting.evaluate_log(
        spark, panel_path, log_path, new_work_dir(spark, "evaluation")
    )


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by lead time."""
    return forecast_log.error_by_lead(
        load_panel(spark, data_dir), _load_forecast_log(spark, data_dir)
    )


def forecast_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List holdout product-days whose forecast is missing, invalid or late, or has no matching actual."""
    panel, holdout = load_panel_and_holdout(spark, data_dir)
    return forecast_log.coverage_audit(
        panel, _load_forecast_log(spark, data_dir), holdout
    )


def _load_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_log")


def _score_logged_forecasts(
    spark: SparkSession, data_dir: str, panel: DataFrame, holdout: Span
) -> DataFrame:
    forecasts = forecast_log.get_latest_forecasts(clip_forecast(spark, data_dir))
    return evaluation.scored_holdout(panel, forecasts, holdout)
