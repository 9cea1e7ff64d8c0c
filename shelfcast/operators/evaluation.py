"""Evaluate one-day-ahead forecasts against the seasonal-naive baseline on a holdout.

``scored_holdout`` builds the table that the other functions read. Its forecasts may come from any source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.accuracy import improvement_pct, mae, mase
from shelfcast.functions.calendar import is_saturday
from shelfcast.functions.history import SEASON
from shelfcast.functions.numeric import round_for_comparison, mean_where, share_where
from shelfcast.operators.baselines import seasonal_naive, training_error
from shelfcast.operators.ranking import exact_median, rank_top_n
from shelfcast.operators.spans import Span, flag_closures
from shelfcast.operators.summaries import combine_summaries
from shelfcast.schemas import PANEL_KEY, Schema

FORECASTS = ("baseline", "model")
SCORED_HOLDOUT: Schema = {
    "stock_code": "string",
    "sale_date": "date",
    "y_true": "double",
    "pred_baseline": "double",
    "pred_model": "double",
    "scale": "double",
}


def scored_holdout(
    panel: DataFrame, forecasts: DataFrame, holdout: Span, season: int = SEASON
) -> DataFrame:
    """Return holdout rows with the actual quantity, both forecasts and the product's scale.

    ``forecasts`` must have one ``pred_model`` per product and day. Rows missing a forecast and products
    without a positive scale are excluded, so that every metric is computed over the same rows.
    """
    scorable = scorable_rows(seasonal_naive(panel, season), holdout)
    return scorable.join(
        forecasts.select(*PANEL_KEY, "pred_model"), list(PANEL_KEY)
    ).select(*SCORED_HOLDOUT)


def scorable_rows(panel: DataFrame, holdout: Span) -> DataFrame:
    """Return the scorable holdout rows with ``y_true`` and ``scale``. The panel must have ``pred_baseline``."""
    return (
        panel.withColumn(
            "scale", training_error(holdout).over(Window.partitionBy("stock_code"))
        )
        .filter(
            holdout.covers() & F.col("pred_baseline").isNotNull() & (F.col("scale") > 0)
        )
        .withColumnRenamed("quantity", "y_true")
    )


def forecast_errors(prefix: str = "", condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for ``mae_baseline`` and ``mae_model``, optionally filtered and prefixed."""
    return [
        mae("y_true", f"pred_{name}", condition).alias(f"{prefix}mae_{name}")
        for name in FORECASTS
    ]


def pooled_accuracy(scored: DataFrame) -> DataFrame:
    """Compute the baseline and model MAE over all rows, and the model's improvement."""
    return scored.agg(F.count("*").alias("points"), *forecast_errors()).withColumn(
        "improvement_pct", improvement_pct("mae_baseline", "mae_model")
    )


def per_series_metrics(scored: DataFrame) -> DataFrame:
    """Compute each product's MAE and MASE for both forecasts, and the model's improvement."""
    errors = scored.groupBy("stock_code").agg(
        F.count("*").alias("points"), *forecast_errors(), F.max("scale").alias("scale")
    )
    return errors.withColumns(
        {
            **{f"mase_{name}": mase(f"mae_{name}", "scale") for name in FORECASTS},
            "improvement_pct": improvement_pct("mae_baseline", "mae_model"),
        }
    ).drop("scale")


def series_summary(metrics: DataFrame) -> DataFrame:
    """Summarize materialized ``per_series_metrics`` in a single row.

    A null improvement does not count as a win and is excluded from the median.
    """
    averages = metrics.agg(
        F.count("*").alias("n_series"),
        share_where(round_for_comparison("improvement_pct") > 0).alias(
            "series_win_rate"
        ),
        *(F.avg(f"mase_{name}").alias(f"mean_mase_{name}") for name in FORECASTS),
    )
    median = exact_median(metrics, "improvement_pct").toDF(
        "median_series_improvement_pct"
    )
    return combine_summaries(averages, median)


def best_and_worst(metrics: DataFrame, best: int = 5, worst: int = 3) -> DataFrame:
    """Return the top and bottom products of materialized ``per_series_metrics`` by improvement. Nulls rank last."""
    improvement = round_for_comparison("improvement_pct")
    top = rank_top_n(
        metrics, [improvement.desc_nulls_last(), F.asc("stock_code")], best
    )
    bottom = rank_top_n(
        metrics, [improvement.asc_nulls_first(), F.desc("stock_code")], worst
    )
    overall_rank = metrics.agg(F.count("*")).scalar() + 1 - F.col("rnk")
    extremes = top.withColumn("side", F.lit("best")).unionByName(
        bottom.withColumns({"side": F.lit("worst"), "rnk": overall_rank})
    )
    return extremes.select(
        "side", "rnk", "stock_code", "mae_baseline", "mae_model", "improvement_pct"
    )


def closed_day_errors(scored: DataFrame, closures: DataFrame) -> DataFrame:
    """Break down accuracy by Saturdays, announced closures and open days to show where a forecast does better."""
    day_kind = (
        F.when(is_saturday(), "saturday")
        .when(F.col("is_listed"), "closure")
        .otherwise("open")
    )
    return (
        flag_closures(scored, closures)
        .groupBy(day_kind.alias("day_kind"))
        .agg(
            F.count("*").alias("points"),
            F.avg("y_true").alias("actual_mean"),
            *(F.avg(f"pred_{name}").alias(f"{name}_mean") for name in FORECASTS),
            *forecast_errors(),
        )
    )


def evaluation_summary(
    scored: DataFrame, metrics: DataFrame, holdout: Span
) -> DataFrame:
    """Build a single-row evaluation summary from scored rows and their materialized ``per_series_metrics``."""
    on_saturday = is_saturday()
    pooled = scored.agg(
        F.min("sale_date").alias("test_start"),
        F.max("sale_date").alias("test_end"),
        F.count("*").alias("n_test_points"),
        *forecast_errors("pooled_"),
        F.struct(
            mean_where(on_saturday, F.col("y_true")).alias("saturday_actual_mean"),
            *(
                mean_where(on_saturday, F.col(f"pred_{f}")).alias(
                    f"saturday_pred_{f}_mean"
                )
                for f in FORECASTS
            ),
            *forecast_errors("saturday_", on_saturday),
            *forecast_errors("nonsat_", ~on_saturday),
        ).alias("by_day_kind"),
    )
    return combine_summaries(pooled, series_summary(metrics)).select(
        F.lit(holdout.days).alias("test_days"),
        "test_start",
        "test_end",
        "n_series",
        "n_test_points",
        "pooled_mae_baseline",
        "pooled_mae_model",
        improvement_pct("pooled_mae_baseline", "pooled_mae_model").alias(
            "pooled_improvement_pct"
        ),
        "median_series_improvement_pct",
        "series_win_rate",
        "mean_mase_baseline",
        "mean_mase_model",
        "by_day_kind.*",
    )
