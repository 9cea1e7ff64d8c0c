"""Model features. A row's features depend only on its date and on earlier quantities of the same product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import CALENDAR_FEATURES, calendar_features
from shelfcast.functions.history import (
    HISTORY_FEATURES,
    LAGS,
    LOOKBACK_DAYS,
    MEAN_WINDOWS,
    history_features,
)
from shelfcast.operators.spans import Span
from shelfcast.schemas import DEMAND_PANEL, Schema

FEATURE_TABLE: Schema = {
    **DEMAND_PANEL,
    **dict.fromkeys(CALENDAR_FEATURES, "int"),
    **dict.fromkeys(HISTORY_FEATURES, "double"),
}
NEXT_DAY_FEATURES: Schema = {
    "stock_code": "string",
    "next_date": "date",
    **dict.fromkeys(HISTORY_FEATURES, "double"),
}
RECENT_DAYS: Schema = {
    "stock_code": "string",
    "recent": "array<struct<sale_date:date,quantity:double>>",
}


def feature_table(
    panel: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = MEAN_WINDOWS
) -> DataFrame:
    """Add calendar, lag and rolling-mean features to every row. Warm-up rows are retained with nulls."""
    return panel.withColumns({**calendar_features(), **history_features(lags, windows)})


def build_features_for_span(panel: DataFrame, span: Span) -> DataFrame:
    """Build the ``feature_table`` rows for a span, reading only that span and its lookback from a complete panel."""
    return feature_table(
        panel.filter(span.with_lookback(LOOKBACK_DAYS).covers())
    ).filter(span.covers())


def collect_days_desc() -> Column:
    """Return an aggregate expression that collects a product's distinct (date, quantity) pairs, newest first."""
    return F.sort_array(F.collect_set(F.struct("sale_date", "quantity")), asc=False)


def collect_recent_days(panel: DataFrame) -> DataFrame:
    """Collect each product's ``recent`` days, newest first. This is all the history next-day features need."""
    return panel.groupBy("stock_code").agg(
        F.slice(collect_days_desc(), 1, LOOKBACK_DAYS).alias("recent")
    )


def explode_recent_days(recent_days: DataFrame) -> DataFrame:
    """Explode the output of ``collect_recent_days`` back into panel rows."""
    return recent_days.select("stock_code", F.inline("recent"))
