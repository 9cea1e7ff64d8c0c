"""Training, forecasting and evaluation jobs for a stored panel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.history import SEASON
from shelfcast.models.boosted import DEFAULT_BOOSTING, BoostedModel, BoostingParams
from shelfcast.models.horizon import HORIZON_DAYS, boosted_horizon_forecast
from shelfcast.models.inputs import TrainingSet, product_encoding, training_features
from shelfcast.operators import evaluation
from shelfcast.operators.forecast_log import (
    get_latest_forecasts,
    select_valid_forecasts,
)
from shelfcast.operators.holdout import (
    HOLDOUT_DAYS,
    describe_split,
    holdout_span,
    time_split,
    training_span,
)
from shelfcast.operators.panel import TOP_PRODUCTS
from shelfcast.operators.spans import Span, get_span_and_row_count
from shelfcast.plans.dataset import build_panel
from shelfcast.runtime import cached, run_concurrently
from shelfcast.schemas import FORECAST_LOG
from shelfcast.sources import files, sinks
from shelfcast.sources.readers import read_panel, read_parquet


def split_panel(
    spark: SparkSession,
    panel_path: str,
    output_dir: str,
    *,
    test_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Split a panel at a cutoff date, write the ``train`` and ``test`` tables, and return a summary of the split."""
    panel = read_panel(spark, panel_path)
    holdout = holdout_span(panel, test_days)
    train, test = time_split(panel, holdout)
    stored_splits = sinks.write_reports(
        spark, output_dir, {"train": train, "test": test}, inputs=[panel_path]
    )
    return describe_split(stored_splits["train"], stored_splits["test"], holdout)


def evaluate_model(
    spark: SparkSession,
    panel_path: str,
    report_dir: str,
    *,
    test_days: int = HOLDOUT_DAYS,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train the global model on pre-holdout data and evaluate it on the holdout against the seasonal-naive baseline.

    Writes the ``write_evaluation`` tables and returns the summary. Training, predictions, the baseline and the
    error scale share one feature table, so the panel is shuffled only once.
    """
    panel = read_panel(spark, panel_path)
    panel_span, row_count = get_span_and_row_count(panel)
    holdout = panel_span.tail(test_days)
    train_span = training_span(panel_span, holdout)
    with cached(training_features(panel, row_count)) as features:
        train = features.filter(train_span.covers())
        model = BoostedModel.fit(
            TrainingSet.from_features(train, product_encoding(train), train_span),
            params,
        )
        scorable = evaluation.scorable_rows(
            features.withColumn("pred_baseline", F.col(f"lag_{SEASON}")), holdout
        )
        return write_evaluation(
            model.predict(scorable).select(*evaluation.SCORED_HOLDOUT),
            holdout,
            report_dir,
        )


def evaluate_log(
    spark: SparkSession,
    panel_path: str,
    log_path: str,
    report_dir: str,
    *,
    test_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Evaluate externally generated forecasts against the seasonal-naive baseline, without training a model.

    Writes the ``write_evaluation`` tables and returns the summary.
    """
    panel = read_panel(spark, panel_path)
    holdout = holdout_span(panel, test_days)
    forecasts = get_latest_forecasts(
        select_valid_forecasts(read_parquet(spark, log_path, FORECAST_LOG))
    )
    return write_evaluation(
        evaluation.scored_holdout(panel, forecasts, holdout), holdout, report_dir
    )


def build_and_evaluate(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    *,
    products: int = TOP_PRODUCTS,
    expected_rows: int | None = None,
    file_format: str = "parquet",
    test_days: int = HOLDOUT_DAYS,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Build the panel from raw lines, train and evaluate the global model, and return the scored holdout.

    A panel committed to ``output_dir`` by a previous run is reused; an incomplete one is rebuilt.
    """
    panel_path = files.join(output_dir, "panel")
    report_dir = files.join(output_dir, "evaluation")
    if not files.has_success_marker(spark, panel_path):
        build_panel(
            spark,
            lines_path,
            panel_path,
            products=products,
            expected_rows=expected_rows,
            file_format=file_format,
        )
    evaluate_model(spark, panel_path, report_dir, test_days=test_days, params=params)
    return read_parquet(
        spark, files.join(report_dir, "scored_holdout"), evaluation.SCORED_HOLDOUT
    )


def forecast_ahead(
    spark: SparkSession,
    panel_path: str,
    output_path: str,
    *,
    horizon: int = HORIZON_DAYS,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Fit the global model on the full panel and write forecasts for the next ``horizon`` days."""
    sinks.validate_output_path(spark, output_path, panel_path)
    panel = read_panel(spark, panel_path)
    model = BoostedModel.fit(TrainingSet.from_panel(panel), params)
    return sinks.write_table(
        boosted_horizon_forecast(panel, model, horizon), output_path
    )


def write_evaluation(scored_df: DataFrame, holdout: Span, report_dir: str) -> DataFrame:
    """Write ``scored_holdout``, ``per_series_metrics``, ``best_worst_series`` and a JSON ``summary``.

    Downstream tables are computed from the written upstream tables. Returns the summary read back from storage.
    """

    def write_report(
        name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        return sinks.write_table(df, files.join(report_dir, name), file_format)

    scored_df = write_report("scored_holdout", scored_df)
    metrics = write_report(
        "per_series_metrics", evaluation.per_series_metrics(scored_df)
    )
    _, summary = run_concurrently(
        scored_df.sparkSession,
        lambda: write_report("best_worst_series", evaluation.best_and_worst(metrics)),
        lambda: write_report(
            "summary",
            evaluation.evaluation_summary(scored_df, metrics, holdout),
            "json",
        ),
    )
    return summary
