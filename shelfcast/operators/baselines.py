"""Baseline forecasts that need no training, and comparisons between them. Any model should outperform these."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.accuracy import absolute_error, mase
from shelfcast.functions.calendar import is_saturday, sale_date_column
from shelfcast.functions.history import (
    HISTORY_FEATURES,
    SEASON,
    history_features,
    lag_quantity,
)
from shelfcast.functions.numeric import mean_where, sum_where
from shelfcast.operators.cleaning import drop_undated_lines
from shelfcast.operators.grouping import aggregate_in_parts
from shelfcast.operators.features import build_features_for_span
from shelfcast.operators.spans import Span, get_date_span, flag_closures
from shelfcast.runtime import materialize_compressed

BACKTEST_METHODS = ("lag_1", "lag_7", "roll_mean_28")
# Validation errors that agree to this many decimals are treated as a tie.
ERROR_DECIMALS = 6


def seasonal_naive(panel: DataFrame, season: int = SEASON) -> DataFrame:
    """Add ``pred_baseline``, the quantity one season earlier. A closed Saturday thus gives 0 for the next one."""
    return panel.withColumn("pred_baseline", lag_quantity(season))


def training_error(holdout: Span) -> Column:
    """Return an aggregate expression for the baseline MAE over ``seasonal_naive`` rows before the holdout."""
    return mean_where(holdout.follows(), absolute_error("quantity", "pred_baseline"))


def seasonal_scale(panel: DataFrame, holdout: Span, season: int = SEASON) -> DataFrame:
    """Compute each product's ``scale``, the MASE denominator. A series is scorable only if it is positive."""
    return (
        seasonal_naive(panel, season)
        .groupBy("stock_code")
        .agg(
            F.count_if(holdout.follows()).alias("train_rows"),
            training_error(holdout).alias("scale"),
        )
        .withColumn("is_scorable", F.coalesce(F.col("scale") > 0, F.lit(False)))
    )


def open_day_baseline(panel: DataFrame, closures: DataFrame) -> DataFrame:
    """Forecast 0 on closed days, and otherwise the quantity of the latest open day of the same weekday."""
    is_closed = F.col("is_closed")
    weekday_window = Window.partitionBy(
        "stock_code", F.weekday("sale_date"), is_closed
    ).orderBy("sale_date")
    return (
        flag_closures(panel, closures)
        .select(*panel.columns, (is_saturday() | F.col("is_listed")).alias("is_closed"))
        .withColumns(
            {
                "source_date": F.when(
                    ~is_closed, F.lag("sale_date").over(weekday_window)
                ),
                "pred_qty": F.when(is_closed, 0.0).otherwise(
                    F.lag("quantity").over(weekday_window)
                ),
            }
        )
    )


def rolling_origin_backtest(
    panel: DataFrame, holdout: Span, num_folds: int = 6
) -> DataFrame:
    """Score the ``BACKTEST_METHODS`` on the holdout (fold 1) and on earlier windows of the same length.

    The panel is shuffled once. Each fold's scale is computed from running sums over the product's earlier
    folds. All days before the oldest fold are grouped into one extra fold.
    """
    fold_offset = F.floor(F.datediff(F.lit(holdout.last), "sale_date") / holdout.days)
    has_all_forecasts = F.array_size(
        F.array_compact(F.array(*BACKTEST_METHODS))
    ) == len(BACKTEST_METHODS)
    seasonal_error = absolute_error("quantity", f"lag_{SEASON}")
    per_fold = (
        panel.filter(F.col("sale_date") <= holdout.last)
        .withColumns(history_features())
        .withColumn("ready", has_all_forecasts)
        .groupBy(
            "stock_code",
            (F.least(fold_offset, F.lit(num_folds)) + 1).cast("int").alias("fold"),
        )
        .agg(
            F.count_if("ready").alias("points"),
            F.sum(seasonal_error).alias("seasonal_error"),
            F.count(seasonal_error).alias("seasonal_rows"),
            F.map_from_arrays(
                F.lit(list(BACKTEST_METHODS)),
                F.array(
                    *(
                        sum_where(F.col("ready"), absolute_error("quantity", m))
                        for m in BACKTEST_METHODS
                    )
                ),
            ).alias("errors"),
        )
    )
    prior_folds = (
        Window.partitionBy("stock_code")
        .orderBy(F.desc("fold"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scale = F.try_divide(
        F.sum("seasonal_error").over(prior_folds),
        F.sum("seasonal_rows").over(prior_folds),
    )
    return (
        per_fold.withColumn("scale", scale)
        .filter((F.col("scale") > 0) & (F.col("points") > 0))
        .select("fold", "points", "scale", F.explode("errors").alias("method", "error"))
        .groupBy("fold", "method")
        .agg(
            F.date_sub(F.lit(holdout.first), (F.col("fold") - 1) * holdout.days).alias(
                "test_start"
            ),
            F.sum("points").alias("points"),
            (F.sum("error") / F.sum("points")).alias("pooled_mae"),
            F.avg(mase(F.col("error") / F.col("points"), "scale")).alias("mean_mase"),
        )
    )


def best_baseline_per_product(panel: DataFrame, holdout: Span) -> DataFrame:
    """Select each product's best lag or rolling mean on the window before the holdout, then score it on the holdout."""
    validation = holdout.preceding(holdout.days)
    in_validation = validation.covers()
    in_holdout = holdout.covers()

    def score_candidate(preference: int, method: str) -> Column:
        error = absolute_error("quantity", method)
        validation_mae = mean_where(in_validation, error)
        return F.struct(
            F.round(validation_mae, ERROR_DECIMALS).alias("compared_mae"),
            F.lit(preference).alias("preference"),
            F.lit(method).alias("method"),
            validation_mae.alias("validation_mae"),
            mean_where(in_holdout, error).alias("holdout_mae"),
        )

    candidates = F.array(
        *(
            score_candidate(*indexed_method)
            for indexed_method in enumerate(HISTORY_FEATURES)
        )
    )
    return (
        build_features_for_span(panel, Span(validation.first, holdout.last))
        .dropna(subset=list(HISTORY_FEATURES))
        .groupBy("stock_code")
        .agg(
            F.array_min(candidates).alias("best"),
            mean_where(in_holdout, absolute_error("quantity", f"lag_{SEASON}")).alias(
                "baseline_mae"
            ),
        )
        .select(
            "stock_code",
            "best.method",
            "best.validation_mae",
            "best.holdout_mae",
            "baseline_mae",
        )
        .filter(F.col("validation_mae").isNotNull())
    )


def country_series_baseline(
    lines: DataFrame, holdout_days: int, season: int = SEASON
) -> DataFrame:
    """Score the seasonal-naive forecast for each product and country, using clean lines.

    These series are very sparse, so they are never zero-filled. The error can be nonzero only on a day with
    a sale or one season later. Each sale is therefore exploded into a row for both dates, and errors are
    averaged over the number of calendar days.
    """
    series_key = ("stock_code", "country")
    quantity = F.col("quantity")
    sales = materialize_compressed(
        drop_undated_lines(lines).select(
            *series_key, sale_date_column().alias("sale_date"), quantity
        ),
        "sales",
    )
    span = get_date_span(sales)
    holdout = span.tail(holdout_days)
    forecast_span = Span(span.first + timedelta(season), span.last)

    def build_entry(day: Column, actual: Column, forecast: Column) -> Column:
        return F.struct(
            day.alias("sale_date"), actual.alias("actual"), forecast.alias("forecast")
        )

    def compute_mae(period: Span) -> Column:
        eval_span = period.overlap(forecast_span)
        return F.try_divide(
            sum_where(eval_span.covers(), absolute_error("actual", "forecast")),
            F.lit(eval_span.days),
        )

    entries = F.array(
        build_entry(F.col("sale_date"), quantity, F.lit(0)),
        build_entry(F.date_add("sale_date", season), F.lit(0), quantity),
    )

    def score_series(df: DataFrame) -> DataFrame:
        return (
            df.select(*series_key, F.inline(entries))
            .groupBy(*series_key, "sale_date")
            .agg(F.sum("actual").alias("actual"), F.sum("forecast").alias("forecast"))
            .groupBy(*series_key)
            .agg(
                sum_where(holdout.covers(), F.col("actual")).alias("holdout_qty"),
                compute_mae(holdout).alias("mae"),
                compute_mae(holdout.preceding(span.days)).alias("scale"),
            )
        )

    return aggregate_in_parts(sales, series_key, score_series).withColumn(
        "mase", mase("mae", "scale")
    )
