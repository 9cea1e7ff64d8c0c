"""Forecast error metrics. Undefined metrics evaluate to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent


def absolute_error(actual: str, forecast: str) -> Column:
    """Return the absolute difference between the actual and forecast values."""
    return F.abs(F.col(actual) - F.col(forecast))


def mae(actual: str, forecast: str, where: Column | None = None) -> Column:
    """Aggregate: mean absolute error. Null if any value is missing, to avoid understating the error."""
    error = absolute_error(actual, forecast)
    is_included = F.lit(True) if where is None else where
    return F.when(
        F.count_if(is_included & error.isNull()) == 0, F.avg(F.when(is_included, error))
    )


def mase(error: Column | str, scale: Column | str) -> Column:
    """Return the mean absolute scaled error: MAE divided by the in-sample seasonal-naive error."""
    return F.try_divide(error, scale)


def improvement_pct(baseline_error: str, model_error: str) -> Column:
    """Return the model's percentage reduction in error relative to the baseline."""
    return percent(F.col(baseline_error) - F.col(model_error), baseline_error)
