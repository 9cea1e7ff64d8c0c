"""External forecasts, stored as a log that may hold multiple versions for each product-day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.accuracy import mae
from shelfcast.functions.numeric import clip_at_zero
from shelfcast.operators.joins import salted_join
from shelfcast.operators.spans import Span, get_date_span
from shelfcast.runtime import materialize
from shelfcast.schemas import PANEL_KEY

_ENTRY_COLUMNS = ("forecast_id", "issued_ts", "pred_model")


def is_valid_forecast() -> Column:
    """Return a predicate that is true when ``pred_qty`` is neither null nor NaN."""
    return F.col("pred_qty").isNotNull() & ~F.isnan("pred_qty")


def select_valid_forecasts(log: DataFrame) -> DataFrame:
    """Select valid entries with the forecast as ``pred_model``, clipped at 0 because demand cannot be negative."""
    clipped = clip_at_zero(F.col("pred_qty")).alias("pred_model")
    return log.filter(is_valid_forecast()).select(
        *PANEL_KEY, "forecast_id", "issued_ts", clipped
    )


def latest_entry_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for the most recently issued entry, breaking ties by highest ``forecast_id``."""
    latest_entry = F.max(F.struct("issued_ts", "forecast_id", "pred_model"))
    return {name: latest_entry[name] for name in _ENTRY_COLUMNS}


def get_latest_forecasts(entries: DataFrame) -> DataFrame:
    """Return the latest ``select_valid_forecasts`` entry for each product-day, with its number of ``versions``."""
    return entries.groupBy(*PANEL_KEY).agg(
        *(value.alias(name) for name, value in latest_entry_aggregates().items()),
        F.count_distinct("forecast_id").alias("versions"),
    )


def daily_errors(panel: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute daily totals and MAE over the products that have both an actual and a current forecast."""
    return (
        panel.join(forecasts, list(PANEL_KEY))
        .groupBy("sale_date")
        .agg(
            F.count("*").alias("points"),
            F.sum("quantity").alias("actual_qty"),
            F.sum("pred_model").alias("forecast_qty"),
            mae("quantity", "pred_model").alias("mae"),
        )
    )


def error_by_lead(panel: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the accuracy of all forecast versions by lead time in days."""
    lead_days = F.datediff("sale_date", F.col("issued_ts").cast("date"))
    entries = materialize(select_valid_forecasts(log).distinct())
    return (
        salted_join(entries, panel.filter(get_date_span(entries).covers()), PANEL_KEY)
        .groupBy(lead_days.alias("lead_days"))
        .agg(
            F.count("*").alias("points"),
            F.avg("quantity").alias("actual_mean"),
            F.avg("pred_model").alias("forecast_mean"),
            mae("quantity", "pred_model").alias("mae"),
        )
    )


def coverage_audit(panel: DataFrame, log: DataFrame, holdout: Span) -> DataFrame:
    """Return the holdout product-days that cannot be scored fairly, with the first failed check as ``problem``."""
    log_summary = (
        log.filter(holdout.covers())
        .groupBy(*PANEL_KEY)
        .agg(
            F.count_distinct("forecast_id").alias("entries"),
            F.max(F.when(is_valid_forecast(), F.col("issued_ts")))
            .cast("date")
            .alias("issued_on"),
        )
    )
    actuals = panel.filter(holdout.covers()).select(
        *PANEL_KEY, F.lit(True).alias("has_actual")
    )
    problem = (
        F.when(F.col("has_actual").isNull(), "no_actual")
        .when(F.col("entries").isNull(), "no_forecast")
        .when(F.col("issued_on").isNull(), "unusable")
        .when(F.col("issued_on") >= F.col("sale_date"), "issued_late")
    )
    return (
        actuals.join(log_summary, list(PANEL_KEY), "full")
        .select(
            *PANEL_KEY,
            F.coalesce("entries", F.lit(0)).alias("entries"),
            problem.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )
