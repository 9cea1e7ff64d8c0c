"""Recursive multi-step forecasts past the end of the panel, where each day's forecast is an input to the next.

A product's entire state is an array of its most recent quantities, so the recursion needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import calendar_features
from shelfcast.functions.history import LOOKBACK_DAYS, next_day_features
from shelfcast.models.boosted import BoostedModel
from shelfcast.models.inputs import attach_encoding, encoded_columns
from shelfcast.operators.spans import Span, get_date_span
from shelfcast.runtime import materialize

HORIZON_DAYS = 56
WEEKLY_LAGS = (7, 14, 28)
# Forecast steps between materializations. Higher values slow query planning; lower values launch more jobs.
_STEPS_PER_JOB = 4


def weekly_mean_forecast(
    panel: DataFrame, horizon: int = HORIZON_DAYS, lags: Sequence[int] = WEEKLY_LAGS
) -> DataFrame:
    """Forecast each day as the mean of the values at the given ``lags``, in days. Missing days count as 0."""
    history_span = get_date_span(panel).tail(max(lags))

    def append_forecast(values: Column, _day: Column) -> Column:
        return F.array_append(
            values, sum(F.element_at(values, -lag) for lag in lags) / len(lags)
        )

    forecasts = F.slice(
        F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), "values", append_forecast),
        -horizon,
        horizon,
    )
    return _explode_forecasts(
        _collect_quantities(panel, history_span),
        forecasts,
        F.lit(history_span.last),
        "pred_qty",
    )


def boosted_horizon_forecast(
    panel: DataFrame, model: BoostedModel, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each day with the global model, using its own predictions for lags past the end of the panel."""
    history_span = get_date_span(panel).tail(LOOKBACK_DAYS)
    history = _collect_quantities(panel, history_span).select(
        "stock_code",
        F.lit(history_span.last).alias("sale_date"),
        F.reverse("values").alias("values"),
    )
    state = attach_encoding(history, model.encoding)
    state_columns = state.columns

    next_date = F.date_add("sale_date", 1)
    features = {
        "sale_date": next_date,
        **calendar_features(next_date),
        **next_day_features(F.col("values")),
    }
    encoded = encoded_columns()
    updated_values = F.array_prepend("values", F.col("pred_model"))
    for step in range(horizon):
        if step % _STEPS_PER_JOB == 0:
            state = materialize(state)
        scored = model.predict_encoded(state.withColumns(features).withColumns(encoded))
        state = scored.withColumn("values", updated_values).select(state_columns)
    return _explode_forecasts(
        state,
        F.reverse(F.slice("values", 1, horizon)),
        F.lit(history_span.last),
        "pred_model",
    )


def _collect_quantities(panel: DataFrame, span: Span) -> DataFrame:
    """Collect every product's daily quantities over the span into ``values``, oldest first, with 0 for missing days."""
    by_day = F.map_from_entries(
        F.collect_list(F.when(span.covers(), F.struct("sale_date", "quantity")))
    )
    days = F.sequence(F.lit(span.first), F.lit(span.last))
    values = F.transform(days, lambda day: F.coalesce(F.col("by_day")[day], F.lit(0.0)))
    return (
        panel.groupBy("stock_code")
        .agg(by_day.alias("by_day"))
        .select("stock_code", values.alias("values"))
    )


def _explode_forecasts(
    products: DataFrame, forecasts: Column, origin: Column, output_col: str
) -> DataFrame:
    horizon = F.col("index") + 1
    return products.select(
        "stock_code", F.posexplode(forecasts).alias("index", output_col)
    ).select(
        "stock_code",
        horizon.alias("horizon"),
        F.date_add(origin, horizon).alias("forecast_date"),
        output_col,
    )
